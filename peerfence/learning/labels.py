"""Derive labels from human reviews and use them to evaluate and tune the IQR fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.operators.facts import FACT_KEY, fact_key_columns
from peerfence.operators.fences import with_fences, with_side
from peerfence.plans.detection import Detection
from peerfence.settings import EXAMPLE_TERMS, GraphTerms


def fact_labels(reviews: DataFrame, terms: GraphTerms = EXAMPLE_TERMS) -> DataFrame:
    """Return each fact's latest 'wrong'/'right' review as `(subject, property, lexical, label)`."""
    return (
        reviews.filter("verdict IN ('wrong', 'right')")
        .withColumns(fact_key_columns(terms))
        .groupBy(*FACT_KEY)
        .agg(F.expr("max_by(verdict, struct(reviewed_at, review_id)) AS label"))
    )


def is_held_out() -> Column:
    """Check whether `subject` is in the deterministic 20% holdout set excluded from training."""
    return F.expr("crc32(CAST(subject AS BINARY)) % 5 = 0")


def detector_accuracy(detection: Detection, labels: DataFrame) -> DataFrame:
    """Compute detector precision and recall per property. Untested facts count as not flagged."""
    return (
        detection.checked_facts.join(labels, FACT_KEY)
        .groupBy("property")
        .agg(
            F.expr("count(*) AS n_labelled"),
            F.expr("count_if(label = 'wrong') AS n_wrong"),
            F.expr("count(side) AS n_flagged"),
            F.expr("count_if(label = 'wrong' AND side IS NOT NULL) AS n_caught"),
        )
        .selectExpr(
            "*",
            "try_divide(n_caught, n_flagged) AS flag_precision",
            "try_divide(n_caught, n_wrong) AS flag_recall",
        )
    )


def best_fence_multipliers(
    detection: Detection,
    labels: DataFrame,
    k_tenths: Sequence[int] = (10, 15, 20, 30, 50, 100),
) -> DataFrame:
    """Select the highest-F1 multiplier for each property with a tested fact labelled 'wrong'.

    Ties go to the candidate nearest the detection's current multiplier, then to the smaller one.
    """
    default_k = round(detection.rule.k * 10)
    labelled = detection.checked_facts.filter("n IS NOT NULL").join(labels, FACT_KEY)
    candidates = labelled.withColumn(
        "k_tenths", F.explode(F.lit(sorted({*k_tenths, default_k})))
    )
    scores = (
        with_side(with_fences(candidates, F.expr("k_tenths / 10")))
        .groupBy("property", "k_tenths")
        .agg(
            F.expr("count(*) AS n_labelled"),
            F.expr("count_if(label = 'wrong') AS n_wrong"),
            F.expr("count(side) AS n_flagged"),
            F.expr("count_if(label = 'wrong' AND side IS NOT NULL) AS n_caught"),
        )
        .filter("n_wrong > 0")
        .selectExpr("*", "2 * n_caught / (n_flagged + n_wrong) AS f1")
    )
    return scores.groupBy("property").agg(
        F.expr(
            f"min_by(k_tenths, struct(-f1, abs(k_tenths - {default_k}), k_tenths)) AS k_tenths"
        ),
        F.expr("max(n_labelled) AS n_labelled"),
        F.expr("max(f1) AS f1"),
        F.expr(f"max(f1) FILTER (WHERE k_tenths = {default_k}) AS default_f1"),
    )
