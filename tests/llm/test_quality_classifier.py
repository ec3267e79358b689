"""Tests for training data sampling, boosted trees and classifier accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peerfence.llm.boosting import BoostingParams, fit_forest
from peerfence.llm.quality_classifier import (
    fit_quality_model,
    text_statistics,
    with_quality_score,
    with_statistics,
)
from peerfence.llm.training import Calibration, labelled_sample, sigmoid
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_prose,
    assert_same_multiset,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"


def test_samples_are_bounded_balanced_and_deterministic(spark, crowded_spark):
    records = [(n, f"{n:010}") for n in range(1000)]
    labels = [(n, int(n < 100)) for n in range(2000)]

    def draw_sample(session, rows, max_bytes):
        labels_df = make_df(session, LABEL_SCHEMA, labels)
        return labelled_sample(
            documents(session, rows), labels_df, F.col("text"), 60, max_bytes
        )

    sample = draw_sample(spark, records, 10_000)
    assert np.bincount(sample.labels).tolist() == [30, 30]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([900, 100])
    assert draw_sample(crowded_spark, records[::-1], 10_000).values == sample.values
    assert len(draw_sample(spark, records, 400).values) == 40


def test_sample_excludes_invalid_and_conflicting_labels(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, "e"), (None, "f")]
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 0)],
    )
    assert labelled_sample(
        docs_df, labels_df, F.col("text"), 10, 100
    ).values.to_pylist() == ["a"]


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    labels = (rng.random(20_000) < sigmoid(2 * scores[:, 0] - 1)).astype(int)
    calibration = Calibration.fit(scores, labels, np.ones(20_000))
    assert [*calibration.slopes, calibration.intercept] == pytest.approx(
        [2, -1], abs=0.1
    )


def test_forest_learns_ring_boundary_and_matches_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 3))
    labels = (np.abs(np.hypot(features[:, 0], features[:, 1]) - 1.2) < 0.5).astype(int)
    forest = fit_forest(
        features[:3000], labels[:3000], np.ones(3000), BoostingParams(depth=3)
    )
    assert (
        np.mean((forest.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.93
    )

    def traverse_tree(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_left = row[forest.features[tree, node]] <= forest.thresholds[tree, node]
        return traverse_tree(tree, row, 2 * node + (1 if goes_left else 2))

    expected_logits = [
        forest.base + sum(traverse_tree(tree, row) for tree in range(80))
        for row in features[:50]
    ]
    assert forest.probabilities(features[:50]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array([None, "the Cat!\nthe Cat!\nthe 12.", ""]))
    assert all(values[0] == values[2] == 0 for values in stats.values())
    expected = {
        "n_words": 6,
        "stop_word_share": 3 / 6,
        "top_word_share": 3 / 6,
        "distinct_word_share": 3 / 6,
        "repeated_2_gram_share": 2 / 6,
        "exclamation_share": 2 / 26,
        "dup_line_share": 1 / 3,
        "sentence_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def example(seed):
    """Generate a text. Every third seed gives a low-quality one: all caps, symbol-heavy or repetitive."""
    tokens = words(generate_prose(seed, 30 + seed % 170))
    low_quality_texts = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:4] * 20),
    ]
    return low_quality_texts[seed // 3 % 3] if seed % 3 == 0 else " ".join(tokens)


def test_scores_held_out_and_edge_case_texts(spark):
    records = [(n, example(n)) for n in range(450)] + make_edge_case_records()
    stats_df = with_statistics(
        documents(spark, records, "statistics", "score", "label", "value")
    )
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [(9000, 0), (9001, None)]
    model = fit_quality_model(stats_df, make_df(spark, LABEL_SCHEMA, labels))
    scored_rows = with_quality_score(stats_df, model).collect()
    assert_same_multiset([(row.doc_id, row.text) for row in scored_rows], records)
    assert all(0 <= row.score <= 1 and row.label == "own" for row in scored_rows)
    held_out = [row for row in scored_rows if row.doc_id in range(300, 450)]
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 3 > 0) for row in held_out])
        >= 0.98
    )


def test_handles_empty_tables_and_single_class_labels(spark):
    stats_df = with_statistics(documents(spark, [(1, "a"), (2, None)]))
    labels_df = make_df(spark, LABEL_SCHEMA, [(1, 1), (2, 1)])
    no_label_model, single_class_model = (
        fit_quality_model(stats_df, df) for df in (labels_df.limit(0), labels_df)
    )
    assert [
        row.score for row in with_quality_score(stats_df, no_label_model).collect()
    ] == [0.5, 0.5]
    assert all(
        row.score > 0.5
        for row in with_quality_score(stats_df, single_class_model).collect()
    )
    empty_df = with_statistics(documents(spark, []))
    assert (
        with_quality_score(empty_df, fit_quality_model(empty_df, labels_df)).collect()
        == []
    )
