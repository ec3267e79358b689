"""Tests for the analyses, each using a small graph that isolates one behaviour."""

import random

from peerfence import Detection, Evidence, find_outliers
from peerfence.learning.subject_types import untyped_outliers
from peerfence.operators.facts import numeric_facts
from peerfence.plans import families, linked, releases, variants
from peerfence.sources.tables import SCHEMAS
from tests.helpers import (
    RESOURCE,
    assert_same_rows,
    graph,
    jaccard,
    number,
    random_token_sets,
    rows,
    similarity,
    make_subject_df,
    make_df,
    towns,
    typed,
)

FACT_SCHEMA = "subject string, property string, lexical string, value double"


def test_outliers_are_invariant_to_order_and_duplicates_with_skewed_subject(
    spark, crowded_spark
):
    skewed_triples = [
        number("Town_1", "elevation", f"5.{index}") for index in range(80)
    ]
    triples = towns([*range(1, 11), 19]) + skewed_triples + towns([3, 4], "Hill")
    expected = rows(find_outliers(graph(spark, triples)))
    assert {row[0] for row in expected} == {
        f"Town_{n}" for n in (1, 2, 3, 4, 7, 8, 9, 10, 11)
    }
    shuffled_triples = random.Random(1).sample(triples * 2, 2 * len(triples))
    assert rows(find_outliers(graph(crowded_spark, shuffled_triples))) == expected


def test_subject_with_many_types_is_tested_for_each_type(spark):
    triples = towns([*range(1, 11), 500])
    triples += [typed("Town_1", f"Extra{index:02d}") for index in range(40)]
    triples += [
        number("Town_1", "elevation", value) for value in [*range(2, 31), 55, 900]
    ]
    outliers_df = variants.find_outliers_by_type(Evidence.of(graph(spark, triples)))
    assert rows(
        outliers_df, "subject", "lexical", "n_tested", "n_flagging", "narrowest_type"
    ) == [
        ("Town_1", "55", 41, 41, "Extra00"),
        ("Town_1", "900", 41, 41, "Extra00"),
        ("Town_11", "500", 1, 1, "Town"),
    ]


def test_pair_scores_match_token_set_reference(either_spark):
    token_sets = random_token_sets(11, count=25)
    name_pairs = [(a, b) for a in token_sets for b in token_sets] + [
        ("s1", "s2"),
        ("s1", "unknown"),
    ]
    pairs = [
        (index, RESOURCE + a, RESOURCE + b) for index, (a, b) in enumerate(name_pairs)
    ]

    def compute_scores(left, right):
        return (
            jaccard(left, right),
            similarity(left, right),
            left <= right or right <= left,
        )

    expected = [
        (i, *compute_scores(token_sets[a], token_sets[b]))
        for i, (a, b) in enumerate(name_pairs[:-1])
    ]
    expected += [(len(name_pairs) - 1, None, None, None), (-1, None, None, None)]
    scores_df = families.score_pairs(
        make_df(
            either_spark,
            SCHEMAS["candidate_pairs"],
            [*pairs, (-1, None, RESOURCE + "s1")],
        ),
        make_subject_df(either_spark, token_sets),
    )
    assert_same_rows(rows(scores_df), expected)


def test_cross_check_counts_agreeing_values_at_tolerance_boundary(crowded_spark):
    values = [step / 100 for step in range(-220, 220)] + [
        -0.0,
        1.7e308,
        1.79e308,
        5e-324,
    ]
    facts = [(subject, "p", repr(value), value) for subject in "ab" for value in values]
    facts_df = make_df(crowded_spark, FACT_SCHEMA, [*facts, ("apart", "p", "1", 1.0)])
    clusters_df = make_df(
        crowded_spark,
        "subject string, cluster_id string, cluster_size long",
        [("a", "a", 2), ("b", "a", 2)],
    )
    result_df = linked.cross_check_outliers(
        facts_df.filter("subject != 'b'"), facts_df, clusters_df
    )
    expected = [
        (repr(v), len(values), sum(abs(w - v) <= 0.05 * abs(v) for w in values))
        for v in values
    ]
    assert_same_rows(
        rows(result_df, "lexical", "n_witnesses", "n_agreeing"),
        [*expected, ("1", 0, 0)],
    )


def test_cohort_wide_unit_change_is_flagged_as_drift(spark):
    old_triples = towns(range(1, 12)) + towns(range(1, 12), "Hill")
    new_triples = towns(range(2, 13)) + towns(range(1000, 12000, 1000), "Hill")
    drift_df = releases.compute_fence_drift(
        Detection.of(graph(spark, old_triples)),
        numeric_facts(graph(spark, new_triples)),
    )
    assert rows(drift_df, "cohort_id", "drifted") == [
        ("Hill_1", True),
        ("Town_1", False),
    ]


def test_communities_detect_outliers_missed_by_fragmented_cohorts(spark):
    triples = towns([*range(1, 12), 900])
    for index in range(1, 13):
        extra_types = ["", "wx", "yz"][index % 3]
        triples += [
            typed(f"Town_{index}", name) for name in ["A", "B", "C", *extra_types]
        ]
    detection = Detection.of(graph(spark, triples))
    assert rows(detection.outliers) == []
    assert rows(families.find_community_outliers(detection), "subject", "n") == [
        ("Town_12", 12)
    ]


def test_untyped_subjects_are_checked_against_predicted_type(spark):
    triples = towns([*range(100, 130), 99999])
    for index in range(30):
        triples += [
            typed(f"p{index}", "Person"),
            number(f"p{index}", "height", 160 + index),
        ]
    triples += [number("tall", "height", 1800), number("usual", "height", 170)]
    outliers_df = untyped_outliers(Evidence.of(graph(spark, triples)))
    assert rows(outliers_df, "subject", "predicted") == [("tall", "Person")]
