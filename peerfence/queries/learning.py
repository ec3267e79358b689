"""Queries for model-based scoring, clustering and evaluation against human review labels."""

from pyspark.sql import DataFrame, SparkSession

from peerfence.learning import (
    clusters,
    density,
    error_scores,
    labels,
    relations,
    subject_types,
)
from peerfence.operators.facts import FACT_COLUMNS
from peerfence.queries.inputs import build_graph_detection, load_graph_evidence
from peerfence.sources.tables import read_table
from peerfence.staging import new_scratch_path


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.fact_labels(read_table(spark, folder, "fact_reviews"))


def review_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the detector's precision and recall per property against review labels."""
    return labels.detector_accuracy(
        build_graph_detection(spark, folder), _labels(spark, folder)
    )


def learned_fence_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select the fence multiplier that best fits the review labels for each property."""
    return labels.best_fence_multipliers(
        build_graph_detection(spark, folder), _labels(spark, folder)
    )


def learned_error_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each fact's error probability with a model trained on review labels."""
    model_path = new_scratch_path(spark, "error_model")
    detection = build_graph_detection(spark, folder)
    return error_scores.error_scores(detection, _labels(spark, folder), model_path)


def learned_subject_types(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each subject's type using only its numeric facts."""
    return subject_types.predict_types(load_graph_evidence(spark, folder))


def outliers_predicted_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers for subjects without a profile, using predicted types as peer groups."""
    outliers_df = subject_types.untyped_outliers(load_graph_evidence(spark, folder))
    return outliers_df.select(*FACT_COLUMNS, "predicted", "n", "lower", "upper")


def learned_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster subjects by their tokens into at most 20 broad peer groups."""
    return clusters.cluster_subjects(load_graph_evidence(spark, folder))


def learned_relation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find subjects whose value pair deviates from the relationship fitted for their cohort."""
    return relations.relation_outliers(build_graph_detection(spark, folder))


def learned_density_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts with low likelihood under their group's fitted distribution."""
    return density.density_outliers(build_graph_detection(spark, folder))


def learned_joint_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multivariate outlier score from each subject's numeric values."""
    return relations.joint_scores(build_graph_detection(spark, folder))
