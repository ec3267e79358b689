"""Tests for the ML models: accuracy on held-out data and detection of injected anomalies."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from peerfence.learning.clusters import cluster_subjects
from peerfence.learning.density import density_outliers
from peerfence.learning.error_scores import error_scores
from peerfence.learning.relations import joint_scores
from peerfence.learning.subject_types import predict_types
from peerfence.plans.detection import Detection, Evidence
from peerfence.queries import learning, sql
from tests.helpers import (
    arrow_to_rows,
    graph,
    number,
    rows,
    run_sql,
    make_df,
    towns,
    typed,
)

LABEL_SCHEMA = "subject string, property string, lexical string, label string"


def is_held_out(subject):
    return zlib.crc32(subject.encode()) % 5 == 0


def test_error_scores_rank_held_out_errors_first(spark, sample_folder):
    scores_pdf = (
        learning.learned_error_scores(spark, sample_folder).toArrow().to_pandas()
    )
    assert (
        len(scores_pdf)
        == run_sql(sample_folder, sql.load_query_sql("numeric_facts")).num_rows
    )
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.held_out == scores_pdf.subject.map(is_held_out)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    positive_scores = held_out_pdf.score[held_out_pdf.label == "wrong"].to_numpy()
    negative_scores = held_out_pdf.score[held_out_pdf.label == "right"].to_numpy()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    values = [*range(100, 130), 9999, -1, 1e308, -1e308, 0]
    detection = Detection.of(graph(spark, towns(values)))

    def compute_scores(name, label_fn):
        labels = [
            (f"Town_{index}", "elevation", str(value), label_fn(f"Town_{index}", value))
            for index, value in enumerate(values, start=1)
        ]
        scores_df = error_scores(
            detection, make_df(spark, LABEL_SCHEMA, labels), str(tmp_path / name)
        )
        return dict(rows(scores_df, "subject", "score"))

    def true_label(_, value):
        return "right" if 100 <= value < 130 else "wrong"

    def corrupted_label(subject, value):
        return "wrong" if is_held_out(subject) else true_label(subject, value)

    def single_class_label(subject, _):
        return "wrong" if is_held_out(subject) else "right"

    baseline = compute_scores("honest", true_label)
    assert (
        min(list(baseline[f"Town_{index}"] for index in range(31, 36)))
        > baseline["Town_15"]
    )
    assert compute_scores("spoiled", corrupted_label) == pytest.approx(baseline)
    assert len(set(compute_scores("one_sided", single_class_label).values())) == 1


def test_predicts_types_from_numeric_facts_only(spark, sample_folder):
    result_pdf = (
        learning.learned_subject_types(spark, sample_folder).toArrow().to_pandas()
    )
    query = f"""
        WITH {sql.load_query_sql("parts/stored_evidence")},
        types AS (FROM tokens SEMI JOIN facts USING (subject) WHERE token NOT LIKE '%hypernym%'),
        common AS (SELECT token, count(*) AS n FROM types GROUP BY token
                   HAVING 100 * n >= (SELECT count(DISTINCT subject) FROM types))
        SELECT subject, first(token ORDER BY n, token) FROM (SELECT DISTINCT subject FROM facts)
        LEFT JOIN (FROM types JOIN common USING (token)) USING (subject) GROUP BY subject"""
    expected_labels = dict(arrow_to_rows(run_sql(sample_folder, query)))
    assert dict(zip(result_pdf.subject, result_pdf.label)) == expected_labels
    assert set(result_pdf.predicted) <= set(
        result_pdf.label[~result_pdf.held_out].dropna()
    )
    held_out_pdf = result_pdf[result_pdf.held_out & result_pdf.label.notna()]
    assert (held_out_pdf.predicted == held_out_pdf.label).mean() > 0.8


def test_type_prediction_handles_zero_or_one_class(spark):
    untyped = [number("stray", "elevation", 1e308)]
    assert rows(predict_types(Evidence.of(graph(spark, untyped))), "predicted") == [
        (None,)
    ]
    single_class_df = predict_types(
        Evidence.of(graph(spark, towns(range(9)) + untyped))
    )
    assert set(rows(single_class_df, "predicted")) == {("Town",)}


def test_clustering_converges_with_low_inertia(spark, either_folder):
    clusters = pd.Series(
        dict(rows(learning.learned_profile_clusters(spark, either_folder)))
    )
    evidence_sql = sql.load_query_sql("parts/stored_evidence")
    query = f"WITH {evidence_sql} FROM tokens SEMI JOIN facts USING (subject)"
    tokens_pdf = run_sql(either_folder, query).to_pandas()
    points = pd.crosstab(tokens_pdf.subject, tokens_pdf.token)
    assert set(clusters.index) == set(points.index) and clusters.between(0, 19).all()

    centroids = points.groupby(clusters).mean()
    distances = centroids.apply(
        lambda centroid: ((points - centroid) ** 2).sum(axis=1), axis=1
    ).T
    sq_errors = pd.Series(
        {subject: distances.at[subject, n] for subject, n in clusters.items()}
    )
    assert sq_errors.sum() < 0.45 * ((points - points.mean()) ** 2).to_numpy().sum()
    assert (sq_errors - distances.min(axis=1) < 1e-9).mean() > 0.98


@pytest.mark.parametrize("kinds", [[], ["Town"], ["Town", "Hill"]])
def test_clustering_handles_fewer_profiles_than_clusters(spark, kinds):
    triples = [triple for kind in kinds for triple in towns([1, 2], kind)]
    clusters = rows(cluster_subjects(Evidence.of(graph(spark, triples))))
    assert len(clusters) == 2 * len(kinds)
    assert len({cluster for _, cluster in clusters}) == len(kinds)


def test_density_flags_value_between_modes_and_tolerates_long_tail(spark):
    rng = random.Random(5)
    bimodal = [rng.gauss(mean, mean / 20) for mean in (100, 1000) for _ in range(200)]
    long_tail = [rng.lognormvariate(5, 1.5) for _ in range(400)]
    triples = (
        towns([330, *bimodal])
        + towns([1e12, *long_tail], "Hill")
        + towns([0] * 30, "Flat")
    )
    detection = Detection.of(graph(spark, triples))

    iqr_flagged = {subject for (subject,) in rows(detection.outliers, "subject")}
    density_flagged = {
        subject for (subject,) in rows(density_outliers(detection), "subject")
    }
    assert "Town_1" not in iqr_flagged and len(iqr_flagged) > 30
    assert {"Town_1", "Hill_1"} <= density_flagged and len(density_flagged) < 10


def test_joint_scores_flag_multivariate_outlier_with_in_range_values(spark):
    rng = random.Random(6)
    heights = {f"p{index}": rng.gauss(175, 10) for index in range(200)}
    triples = [
        typed("odd", "Person"),
        number("odd", "height", 190),
        number("odd", "weight", 60),
    ]
    for name, height in heights.items():
        triples += [
            typed(name, "Person"),
            number(name, "height", height),
            number(name, "legs", 2),
        ]
        triples += [number(name, "weight", height - 100 + rng.gauss(0, 2))]
    triples += [
        typed("twice", "Person"),
        *(number("twice", "height", cm) for cm in (170, 171)),
    ]
    detection = Detection.of(graph(spark, triples))

    scores = joint_scores(detection).orderBy("score", ascending=False).collect()
    assert ("odd",) not in rows(detection.outliers, "subject")
    assert scores[0].subject == "odd"
    assert (scores[0].property_x, scores[0].property_y) == ("height", "weight")
    assert scores[0].flagged and sum(row.flagged for row in scores) <= 3
    assert len(scores) == 201
