"""Test similarity joins against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import permutations, product

import pytest

from peerfence.operators.joins import tiled_join
from peerfence.operators.methods import Exact, get_method
from peerfence.operators.nearest import nearest_profiles
from peerfence.operators.set_joins import find_containment_pairs
from peerfence.operators.similarity import find_neighbour_pairs, profile_sets
from peerfence.plans.tuning import find_close_profile_pairs
from tests.helpers import (
    assert_same_rows,
    jaccard,
    index_profiles_by_min_subject,
    make_profile_df,
    random_token_sets,
    rows,
    similarity,
    make_df,
)


def test_tiled_join_returns_each_pair_once(crowded_spark):
    left = [(int(index > 40), index // 2) for index in range(50)] + [(None, 0), (7, 0)]
    right = [(int(index > 25), index) for index in range(30)] + [(None, 0)]
    joined_df = tiled_join(
        make_df(crowded_spark, "key int, a int", left),
        make_df(crowded_spark, "key int, b int", right),
        "key",
    )
    expected = [
        (k, a, b) for (k, a), (j, b) in product(left, right) if k == j and k is not None
    ]
    assert_same_rows(rows(joined_df), expected)


@pytest.mark.parametrize("threshold", [0.0, 0.6])
def test_exact_join_matches_brute_force(either_spark, threshold):
    token_sets = random_token_sets(3)
    expected = [
        (id1, id2, jaccard(tokens1, tokens2), similarity(tokens1, tokens2))
        for (id1, tokens1), (id2, tokens2) in product(
            index_profiles_by_min_subject(token_sets).items(), repeat=2
        )
        if similarity(tokens1, tokens2) > threshold
    ]
    pairs_df = find_neighbour_pairs(
        make_profile_df(either_spark, token_sets), Exact(threshold)
    )
    assert_same_rows(rows(pairs_df, "id1", "id2", "jaccard", "similarity"), expected)


def test_thresholds_are_exclusive_and_use_double_precision(spark):
    tokens = [f"t{index}" for index in range(20)]
    token_sets = {
        "a": set("abc"),
        "b": set("abcde"),
        "x": set(tokens[:15]),
        "y": set(tokens[4:]),
    }
    profiles_df = make_profile_df(spark, token_sets)
    assert rows(find_neighbour_pairs(profiles_df, Exact()).filter("id1 != id2")) == []
    assert rows(find_close_profile_pairs(profiles_df), "id1", "id2") == [
        ("a", "b"),
        ("x", "y"),
    ]


def test_containment_join_matches_brute_force(either_spark):
    token_sets = random_token_sets(4)
    profiles = index_profiles_by_min_subject(token_sets)
    pairs_df = find_containment_pairs(
        profile_sets(make_profile_df(either_spark, token_sets))
    )
    expected = [
        (a, b) for a, b in permutations(profiles, 2) if profiles[a] < profiles[b]
    ]
    assert_same_rows(rows(pairs_df, "id1", "id2"), expected)


def test_nearest_profiles_matches_brute_force_ranking(either_spark):
    token_sets = random_token_sets(5, count=200)
    profiles = index_profiles_by_min_subject(token_sets)
    subject_counts = Counter(token_sets.values())
    expected = []
    for profile_id, tokens in profiles.items():
        ranking = sorted(
            (-jaccard(tokens, other_tokens), -subject_counts[other_tokens], other_id)
            for other_id, other_tokens in profiles.items()
            if other_id != profile_id and tokens & other_tokens
        )
        expected += [
            (profile_id, n, other_id, -s)
            for n, (s, _, other_id) in enumerate(ranking[:3], start=1)
        ]
    assert_same_rows(
        rows(nearest_profiles(make_profile_df(either_spark, token_sets), 3)), expected
    )


@pytest.mark.parametrize(
    ("name", "threshold"),
    [
        ("other", 0.5),
        ("exact", 1.0),
        ("exact", -0.1),
        ("hashing", 0.0),
        ("hashing", float("nan")),
    ],
)
def test_rejects_invalid_method_or_threshold(name, threshold):
    with pytest.raises(ValueError):
        get_method(name, threshold)
