"""Test the shingle-based Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from peerfence.llm import jaccard_join
from peerfence.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_links,
    near_duplicate_classes,
)
from peerfence.llm.prefix_filters import PrefixFilters
from peerfence.staging import TASK_ROWS_SETTING
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_records,
    generate_prose,
    assert_same_multiset,
    words,
)


def shingles(text, width):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def similarity(left, right):
    intersection_size = len(left & right)
    return Fraction(
        intersection_size, max(len(left) + len(right) - intersection_size, 1)
    )


def apply_random_edits(rng, text, n_edits):
    tokens = words(text)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [f"e{rng.randrange(40)}"]
    return " ".join(tokens)


def make_near_duplicate_records(seed):
    """Generate star and chain clusters near the threshold, exact duplicates and shared passages."""
    rng, texts = random.Random(seed), []
    for cluster in range(4):
        base_text = chained_text = generate_prose(
            f"{seed} {cluster}", 40 + 50 * cluster
        )
        for _ in range(14):
            chained_text = apply_random_edits(rng, chained_text, rng.randint(1, 2))
            texts += [
                chained_text,
                apply_random_edits(rng, base_text, rng.randint(0, 4)),
            ]
    texts += [
        f"{generate_prose('passage', 100)} {generate_prose(n, n)}" for n in range(1, 25)
    ]
    numbers = [str(n) for n in range(23)]
    texts += [" ".join(numbers), " ".join(numbers[:20]), " ".join(numbers[4:])]
    texts.append(generate_prose("unnamed", 90))
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_records()


def reference_clusters(records, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in records]
    labels = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        if (
            labels[i] != labels[j]
            and similarity(shingle_sets[i], shingle_sets[j]) >= threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(records, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(records, labels)
            if other_label == label
        ]
        yield doc_id, len(shingle_set), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


def make_session_with_task_rows(spark, task_rows):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, task_rows)
    return session


@pytest.mark.parametrize(
    ("task_rows", "width", "threshold"), [(250_000, 5, "0.8"), (400, 4, "0.85")]
)
def test_clusters_match_all_pairs_reference(spark, task_rows, width, threshold):
    records = make_near_duplicate_records(task_rows)
    docs_df = documents(
        make_session_with_task_rows(spark, task_rows),
        records,
        "node",
        "digest",
        "component_id",
    )
    result_df = near_duplicate_classes(docs_df, width, float(threshold))
    assert_same_multiset(
        result_df.collect(), reference_clusters(records, width, Fraction(threshold))
    )


def test_emits_each_link_between_distinct_shingle_sets_once(spark):
    records = [
        record
        for record in make_near_duplicate_records(1)
        if record[0] not in (None, 9100)
    ]
    result = jaccard_links(
        documents(make_session_with_task_rows(spark, 400), records),
        width=4,
        threshold=0.85,
    )
    canonical_ids = {
        shingles(text, 4): doc_id for doc_id, text in sorted(records, reverse=True)
    }
    expected_links = [
        (*sorted([canonical_ids[a], canonical_ids[b]]), float(similarity(a, b)))
        for a, b in combinations(canonical_ids, 2)
        if similarity(a, b) >= Fraction("0.85")
    ]
    assert any(link[2] == 0.85 for link in expected_links)
    assert_same_rows(result.links.collect(), expected_links)
    expected_members = [
        (n, canonical_ids[shingles(text, 4)] if words(text) else n)
        for n, text in records
    ]
    assert_same_multiset(result.members.drop("n_shingles").collect(), expected_members)


def test_large_near_duplicate_and_shared_passage_groups_avoid_tiling(
    spark, monkeypatch
):
    original_tiles = jaccard_join._StagedJoin._tiles
    tile_counts = []

    def tiles_spy(*args):
        tile_counts.append(original_tiles(*args).select("tile").distinct().count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard_join._StagedJoin, "_tiles", tiles_spy)
    base_text = generate_prose("near", 100)
    passage = generate_prose("passage", 100)
    records = [(n, f"{base_text} {n}") for n in range(2000)]
    records += [
        (n, passage + "".join(f" {n}-{k}" for k in range(15)))
        for n in range(2000, 3000)
    ]
    prefix = " ".join(words(base_text)[:86])
    records += [
        (n, prefix + "".join(f" {n}-{k}" for k in range(15))) for n in range(3000, 4000)
    ]
    result_df = near_duplicate_classes(documents(spark, records)).select(
        "doc_id", "component_id"
    )
    assert_same_multiset(
        result_df.collect(), [(n, n * (n >= 2000)) for n in range(4000)]
    )
    assert tile_counts == [0]


def test_extra_token_orderings_prune_candidates_without_losing_matches():
    rng = np.random.default_rng(0)
    token_sets = [
        np.sort(rng.choice(900, 40, False)).astype(np.uint64) for _ in range(80)
    ]
    token_sets += [tokens[2:] for tokens in token_sets[:10]]
    sizes = np.array([len(tokens) for tokens in token_sets])
    baseline_mask, pruned_mask = (
        PrefixFilters(Fraction(4, 5), n).candidates(sizes, token_sets) for n in (1, 3)
    )
    assert pruned_mask[np.arange(10), np.arange(80, 90)].all()
    assert (
        pruned_mask <= baseline_mask
    ).all() and pruned_mask.sum() < baseline_mask.sum() / 3


@pytest.mark.parametrize("broadcast_bytes", [jaccard_join.BROADCAST_BYTES, -1])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(jaccard_join, "BROADCAST_BYTES", broadcast_bytes)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    text_a, text_b, text_c = (generate_prose(seed, 100) for seed in range(3))
    expected = [
        (2, text_a + " more"),
        (4, text_b),
        (4, text_c),
        (8, None),
        (9, None),
        (None, "alone"),
    ]
    duplicates = [
        (3, text_a),
        (None, text_a),
        (4, text_b),
        (5, text_b),
        (5, text_b),
        (8, None),
    ]
    docs_df = documents(spark, expected + duplicates, "identity", "wins", "n_rows")
    assert_same_multiset(
        drop_near_duplicates(docs_df).collect(),
        [(*row, "own", "own", "own") for row in expected],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        near_duplicate_classes(documents(spark, []), threshold=0)
