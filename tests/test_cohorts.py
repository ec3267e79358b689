"""Test cohorts, connected components and communities against brute-force neighbourhoods."""

from itertools import combinations

import pytest

from peerfence.operators import set_joins
from peerfence.operators.graphs import connected_components
from peerfence.operators.methods import Exact, Hashing, Vocabulary
from peerfence.operators.neighbourhoods import find_neighbourhoods
from peerfence.operators.similarity import profile_sets
from peerfence.plans.detection import Detection, Evidence
from peerfence.plans.families import detect_profile_communities
from peerfence.staging import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING, task_rows
from tests.helpers import (
    assert_same_rows,
    count_joined_rows,
    jaccard,
    index_profiles_by_min_subject,
    make_profile_df,
    random_token_sets,
    rows,
    similarity,
    make_subject_df,
)


def detection(spark, token_sets, method):
    subjects = make_subject_df(spark, token_sets).selectExpr("*", "1 AS n_numbers")
    return Detection(Evidence(subjects.select("subject"), subjects), method)


def levels(neighbourhoods):
    """Return the profile neighbourhoods, followed by those of each nested class level."""
    classes = neighbourhoods.classes
    return [neighbourhoods, *(levels(classes.neighbourhoods) if classes else [])]


def cohorts(spark, token_sets, method):
    """Return cohorts for a large input, asserting subset bundles are used iff tasks are small."""
    result = detection(spark, token_sets, method)
    uses_subsets = (
        sum(len(level.bundled) for level in levels(result.neighbourhoods))
        > method.mark_suffices
    )
    assert uses_subsets == (task_rows(spark) < DEFAULT_TASK_ROWS)
    return rows(result.cohorts)


def brute_force_cohorts(subjects, are_neighbours, keep_loners):
    neighbours = {
        a: frozenset(b for b in subjects if are_neighbours(a, b)) for a in subjects
    }
    members = {
        a: [b for b in subjects if neighbours[b] == neighbours[a]] for a in subjects
    }
    included_subjects = [a for a in subjects if keep_loners or len(neighbours[a]) > 1]
    return [
        (a, min(members[a]), len(members[a]), len(neighbours[a]))
        for a in included_subjects
    ]


def test_transitively_similar_subjects_form_separate_cohorts(spark):
    token_strings = {"A": "1234", "A2": "1234", "B": "12345", "C": "23456", "D": "9"}
    token_sets = {subject: set(tokens) for subject, tokens in token_strings.items()}
    chain_cohorts = [
        ("A", "A", 2, 3),
        ("A2", "A", 2, 3),
        ("B", "B", 1, 4),
        ("C", "C", 1, 2),
    ]
    assert rows(detection(spark, token_sets, Exact()).cohorts) == [
        *chain_cohorts,
        ("D", "D", 1, 1),
    ]
    assert (
        rows(detection(spark, token_sets, Hashing(num_hash_tables=32)).cohorts)
        == chain_cohorts
    )


def test_exact_cohorts_match_brute_force(either_spark):
    token_sets = random_token_sets(6, count=150)
    expected = brute_force_cohorts(
        token_sets,
        lambda a, b: similarity(token_sets[a], token_sets[b]) > 0.6,
        keep_loners=True,
    )
    assert_same_rows(cohorts(either_spark, token_sets, Exact()), expected)


def reference_cohorts(spark, token_sets, method):
    set_rows = profile_sets(make_profile_df(spark, token_sets), method).rows.collect()
    encoded = {
        frozenset(token_sets[row.id]): (set(row["items"]), row.marks)
        for row in set_rows
    }

    def are_neighbours(a, b):
        if isinstance(method, Exact):
            return similarity(token_sets[a], token_sets[b]) > method.threshold
        (items_a, signature_a), (items_b, signature_b) = (
            encoded[frozenset(token_sets[s])] for s in (a, b)
        )
        shares_hash = any(x == y for x, y in zip(signature_a, signature_b))
        return shares_hash and 1 - jaccard(items_a, items_b) < method.threshold

    return brute_force_cohorts(token_sets, are_neighbours, method.keeps_loners)


@pytest.mark.parametrize("method", [Hashing(num_features=32), Vocabulary(0.55)])
def test_minhash_cohorts_match_brute_force(either_spark, method):
    token_sets = random_token_sets(7, count=150)
    expected = reference_cohorts(either_spark, token_sets, method)
    assert_same_rows(cohorts(either_spark, token_sets, method), expected)


def family(length, count):
    """Build `length`-token profiles: shared types, a hypernym per group of 3, up to 5 rare types."""
    token_sets = {}
    for index in range(count):
        rare_types = {f"R{length}-{index // (k + 1)}-{k}" for k in range(index % 6)}
        shared_types = {f"T{k}" for k in range(length - 1 - len(rare_types))}
        token_sets[f"s{length}-{index}"] = {
            *shared_types,
            *rare_types,
            f"H{index // 3}hypernym",
        }
    return token_sets


@pytest.mark.parametrize("method", [Exact(), Hashing(), Vocabulary()])
def test_long_similar_profiles_are_compared_as_classes(spark, method):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "13")
    token_sets = (
        family(10, 120) | family(13, 120) | family(20, 120) | {"alone": {"Unique"}}
    )
    result = detection(session, token_sets, method)
    assert result.neighbourhoods.classes
    assert_same_rows(
        rows(result.cohorts), reference_cohorts(session, token_sets, method)
    )


@pytest.mark.parametrize("method", [Exact(), Hashing(num_hash_tables=8)])
def test_intermediate_row_count_scales_roughly_linearly(spark, monkeypatch, method):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "64")
    join_counts = count_joined_rows(monkeypatch, set_joins)

    def count_intermediate_rows(count):
        join_counts.clear()
        all_levels = levels(
            find_neighbourhoods(make_profile_df(session, family(20, count)), method)
        )
        return sum(join_counts) + sum(
            bundles.summands.count()
            for level in all_levels
            for bundles in level.bundled
        )

    baseline_rows = count_intermediate_rows(1500)
    scaled_rows = count_intermediate_rows(3000)
    assert (
        scaled_rows < 2.2 * baseline_rows and scaled_rows < 20 * method.n_marks * 3000
    )


def test_computes_multiple_thresholds_in_one_pass(either_spark):
    token_sets = random_token_sets(8)
    profiles_by_id = index_profiles_by_min_subject(token_sets)
    result = find_neighbourhoods(
        make_profile_df(either_spark, token_sets), Exact(0.3), [0.5, 0.8]
    )
    expected = [
        (
            str(threshold),
            profile_id,
            sum(
                similarity(tokens, other) > threshold
                for other in profiles_by_id.values()
            ),
        )
        for profile_id, tokens in profiles_by_id.items()
        for threshold in (0.3, 0.5, 0.8)
    ]
    totals = result.totals().selectExpr("string(threshold)", "profile_id", "n_profiles")
    assert_same_rows(rows(totals), expected)


@pytest.mark.parametrize("method", [Exact(), Hashing()])
def test_pairs_are_not_materialized_for_large_group_of_similar_profiles(
    crowded_spark, method
):
    token_sets = {f"s{index}": {*"abcde", f"H{index}hypernym"} for index in range(300)}
    result = find_neighbourhoods(make_profile_df(crowded_spark, token_sets), method)
    assert result.listed.filter("profile_key != neighbour_key").count() == 0
    assert result.totals().selectExpr("max(n_profiles)").first()[0] > 250


def test_spanning_links_preserve_connected_components(crowded_spark):
    token_sets = random_token_sets(9)
    profiles_by_id = index_profiles_by_min_subject(token_sets)
    expected = {profile_id: frozenset({profile_id}) for profile_id in profiles_by_id}
    for a, b in combinations(profiles_by_id, 2):
        if jaccard(profiles_by_id[a], profiles_by_id[b]) > 0.6:
            merged = expected[a] | expected[b]
            expected.update(dict.fromkeys(merged, merged))

    jaccard_only = Exact(hypernym_shortcut=False)
    result = find_neighbourhoods(
        make_profile_df(crowded_spark, token_sets), jaccard_only
    )
    components = connected_components(result.spanning_links()).toDF(
        "profile_key", "component"
    )
    assignments = rows(
        components.join(result.profiles, "profile_key"), "component", "profile_id"
    )
    actual = {
        frozenset(
            profile_id for component, profile_id in assignments if component == key
        )
        for key, _ in assignments
    }
    assert actual == set(expected.values())


def test_communities_are_robust_to_missing_and_spurious_edges(either_spark):
    token_sets = {f"town{index}": {*"abcdef", f"t{index}"} for index in range(8)}
    token_sets |= {f"port{index}": {*"abcxyz", f"p{index}"} for index in range(8)}
    token_sets |= {"town_a": {*"abcdef", "u", "v"}, "town_b": {*"abcdef", "x", "y"}}
    token_sets |= {"port_a": {*"abcxyz", "d"}}
    assert jaccard(token_sets["town_a"], token_sets["town_b"]) <= 0.6
    assert jaccard(token_sets["town_b"], token_sets["port_a"]) > 0.6

    result = find_neighbourhoods(make_profile_df(either_spark, token_sets), Exact())
    communities = rows(detect_profile_communities(result), "profile_id", "community_id")
    assert_same_rows(communities, [(name, name[:4] + "0") for name in token_sets])


def test_dense_communities_linked_by_long_chain_are_not_merged(spark):
    token_sets = {f"link{i:02}": {f"T{i + k}" for k in range(5)} for i in range(40)}
    for name, endpoint in (("head", "link00"), ("tail", "link39")):
        token_sets |= {
            f"{name}{i}": {*token_sets[endpoint], f"{name}{i}"} for i in range(8)
        }
    result = find_neighbourhoods(make_profile_df(spark, token_sets), Exact())
    community_ids = dict(
        rows(detect_profile_communities(result), "profile_id", "community_id")
    )
    head_labels, tail_labels = (
        {community_ids[f"{name}{i}"] for i in range(8)} for name in ("head", "tail")
    )
    assert len(head_labels) == len(tail_labels) == 1 and head_labels != tail_labels
    for name, tokens in token_sets.items():
        neighbour_labels = [
            community_ids[other]
            for other in token_sets
            if jaccard(tokens, token_sets[other]) > 0.6
        ]
        assert neighbour_labels.count(community_ids[name]) == max(
            map(neighbour_labels.count, neighbour_labels)
        )
