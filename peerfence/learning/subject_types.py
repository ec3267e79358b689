"""Predict subject types from numeric values alone, to assign untyped subjects to cohorts."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.sets import types_of
from peerfence.learning.labels import is_held_out
from peerfence.operators.joins import lookup_join
from peerfence.operators.profiles import explode_type_tokens
from peerfence.plans.detection import Evidence
from peerfence.plans.variants import find_cohort_outliers
from peerfence.settings import DEFAULT_FENCES, FenceRule
from peerfence.staging import stage, stage_measured

# Values are binned on a log scale at each resolution; 0 encodes only that the property is present.
_BINS_PER_E_FOLD = (0, 2, 8)
DEFAULT_VALUE_SLOTS = 2**14


def type_labels(evidence: Evidence, min_percent: int = 1) -> DataFrame:
    """Return `(subject, label)` using each subject's rarest qualifying type.

    A type qualifies if it covers at least `min_percent` percent of the typed subjects.
    """
    typed_profiles = evidence.profiles.filter(F.size(types_of("tokens")) > 0)
    typed_profiles, n_typed = stage_measured(
        typed_profiles, "coalesce(sum(n_subjects), 0)"
    )
    type_tokens = explode_type_tokens(typed_profiles)
    frequent_types = (
        type_tokens.groupBy("token")
        .agg(F.expr("sum(n_subjects) AS n_holders"))
        .filter(f"100 * n_holders >= {min_percent * n_typed}")
    )
    labels = (
        lookup_join(type_tokens, frequent_types, ["token"])
        .groupBy("profile_key")
        .agg(F.expr("min(struct(n_holders, token)).token AS label"))
    )
    return lookup_join(evidence.eligible, stage(labels), ["profile_key"]).select(
        "subject", "label"
    )


def value_bin_tokens(facts: DataFrame) -> DataFrame:
    """Return `(subject, words)`, with one token per distinct property and value bin."""
    bin_exprs = (
        f"concat_ws(' ', property, {n}, floor(asinh(value) * {n}))"
        for n in _BINS_PER_E_FOLD
    )
    return (
        facts.selectExpr("subject", f"explode(array({', '.join(bin_exprs)})) AS word")
        .groupBy("subject")
        .agg(F.expr("collect_set(word) AS words"))
    )


def predict_types(
    evidence: Evidence, num_features: int = DEFAULT_VALUE_SLOTS
) -> DataFrame:
    """Return `(subject, label, held_out, predicted)` per subject with a fact, using naive Bayes.

    Bins from all properties are hashed into `num_features` buckets, which bounds the number of
    model parameters per type. Increase it for thousands of properties to reduce hash collisions.
    """
    train_filter = "label IS NOT NULL AND NOT held_out"
    subjects = value_bin_tokens(evidence.facts).join(
        type_labels(evidence), "subject", "left"
    )
    subjects, n_train = stage_measured(
        subjects.withColumn("held_out", is_held_out()), f"count_if({train_filter})"
    )
    columns = ["subject", "label", "held_out"]
    if not n_train:
        return subjects.selectExpr(*columns, "string(NULL) AS predicted")

    train_df = subjects.filter(train_filter)
    indexer = StringIndexer(inputCol="label", outputCol="class_no").fit(train_df)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            NaiveBayes(labelCol="class_no", smoothing=0.02),
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
    )
    model = pipeline.fit(indexer.transform(train_df))
    return model.transform(subjects).select(*columns, "predicted")


def untyped_outliers(
    evidence: Evidence,
    rule: FenceRule = DEFAULT_FENCES,
    num_features: int = DEFAULT_VALUE_SLOTS,
) -> DataFrame:
    """Find outliers for subjects without a profile, using their `predicted` type as the cohort."""
    evidence.share()
    predictions = predict_types(evidence, num_features)
    cohorts = predictions.selectExpr(
        "subject", "coalesce(label, predicted) AS cohort_id"
    )
    outliers = find_cohort_outliers(
        evidence, stage(cohorts).filter("cohort_id IS NOT NULL"), rule
    )
    untyped = lookup_join(outliers, evidence.eligible, ["subject"], "left_anti")
    return untyped.withColumnRenamed("cohort_id", "predicted")
