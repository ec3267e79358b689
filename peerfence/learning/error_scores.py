"""Estimate each fact's error probability with logistic regression trained on human labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.learning.labels import is_held_out
from peerfence.operators.facts import FACT_KEY
from peerfence.operators.joins import lookup_join
from peerfence.operators.quartiles import compute_group_quartiles
from peerfence.plans.detection import Detection
from peerfence.staging import stage, stage_measured

_DEFAULT_SCORE = 0.5


def _deviation_sql(value: str, low: str, high: str) -> str:
    """Build SQL for the distance outside `[low, high]` in range widths, capped and log-scaled."""
    width = f"greatest({high} - {low}, 0.05 * abs({high}), 1e-9)"
    return (
        f"log1p(least(greatest({low} - {value}, {value} - {high}, 0) / {width}, 1000))"
    )


_LOG_DEVIATION = _deviation_sql("asinh(value)", "asinh(peer_q1)", "asinh(peer_q3)")

# SQL features of a checked fact. Peers are its group if tested, else all facts of its property.
FEATURE_EXPRESSIONS = {
    "deviation_from_peers": _deviation_sql("value", "peer_q1", "peer_q3"),
    "log_deviation_from_peers": _LOG_DEVIATION,
    "log_deviation_from_cohort": f"IF(n IS NULL, 0, {_LOG_DEVIATION})",
    "log_deviation_from_constant": f"IF(iqr = 0, {_LOG_DEVIATION}, 0)",
    "deviation_from_property": _deviation_sql("value", "overall_q1", "overall_q3"),
    "tested": "n IS NOT NULL",
    "flagged": "side IS NOT NULL",
    "below_peers": "value < peer_q1",
    "other_sign": "signum(value) != signum(peer_q3)",
    "placeholder": "value = -1 OR lexical RLIKE '^-?9{3,}([.]0*)?$'",
}


def fact_features(detection: Detection) -> DataFrame:
    """Return the key and `features` vector (`FEATURE_EXPRESSIONS`) of each fact, tested or not."""
    facts = detection.placed_facts
    quartiles = compute_group_quartiles(
        facts, ["property"], rows_per_group=detection.n_facts
    )
    quartiles = stage(
        quartiles.selectExpr("property", "q1 AS overall_q1", "q3 AS overall_q3")
    )
    feature_array = F.array(
        *(F.expr(f"double({sql})") for sql in FEATURE_EXPRESSIONS.values())
    )
    return (
        lookup_join(detection.checked_facts, quartiles, ["property"])
        .selectExpr(
            "*", *(f"coalesce({q}, overall_{q}) AS peer_{q}" for q in ("q1", "q3"))
        )
        .select(*FACT_KEY, array_to_vector(feature_array).alias("features"))
    )


def train_error_model(features: DataFrame, labels: DataFrame, path: str) -> bool:
    """Train a model on labels outside the holdout set and save it to the new directory `path`.

    Returns False without saving a model unless the training data contains both classes.
    """
    train_df = features.join(labels.filter(~is_held_out()), FACT_KEY)
    # A deterministic row order keeps floating-point sums, and therefore the model, reproducible.
    train_df = train_df.repartition(*FACT_KEY).sortWithinPartitions(*FACT_KEY)
    train_df, has_both_classes = stage_measured(
        train_df.selectExpr("features", "double(label = 'wrong') AS label"),
        "min(label) < max(label)",
    )
    if has_both_classes:
        LogisticRegression(regParam=0.03, tol=1e-5).fit(train_df).save(path)
    return bool(has_both_classes)


def score_facts(features: DataFrame, path: str) -> DataFrame:
    """Return each fact's key and error probability (`score`) using the model at `path`."""
    scored = LogisticRegressionModel.load(path).transform(features)
    return scored.select(
        *FACT_KEY, vector_to_array(F.col("probability"))[1].alias("score")
    )


def error_scores(detection: Detection, labels: DataFrame, model_path: str) -> DataFrame:
    """Train, save and apply a model, returning every fact with `label`, `held_out` and `score`."""
    features = fact_features(detection)
    if train_error_model(features, labels, model_path):
        scores = score_facts(features, model_path)
    else:
        scores = features.withColumn("score", F.lit(_DEFAULT_SCORE))
    return scores.join(labels, FACT_KEY, "left").select(
        *FACT_KEY, "label", is_held_out().alias("held_out"), "score"
    )
