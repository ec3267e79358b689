"""Data quality reports for graph curators."""

from pyspark.sql import DataFrame, SparkSession

from peerfence.plans import curation, gaps, linked
from peerfence.plans.detection import Detection
from peerfence.queries.inputs import build_graph_detection, load_parsed_dump
from peerfence.sources.ntriples import extract_triples
from peerfence.sources.tables import read_triples
from peerfence.staging import run_concurrently


def top_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most extreme outliers for each property."""
    return curation.top_outliers(build_graph_detection(spark, folder).outliers)


def suspect_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Find subjects with outliers in multiple properties."""
    return curation.suspect_subjects(build_graph_detection(spark, folder))


def conflicting_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find value conflicts per subject and property, resolving those with exactly one inlier."""
    return curation.conflicting_values(build_graph_detection(spark, folder))


def repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for outliers that look like sign or power-of-ten errors."""
    return curation.suggest_repairs(build_graph_detection(spark, folder).outliers)


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find numeric properties that a subject lacks but most of its cohort has, with the median."""
    return gaps.missing_values(
        build_graph_detection(spark, folder), read_triples(spark, folder)
    )


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, stratified sample of outliers for manual review."""
    return curation.review_sample(build_graph_detection(spark, folder).outliers)


def outlier_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each outlier in the dump to its source files and lines."""
    parsed = load_parsed_dump(spark, folder)
    return curation.find_source_lines(
        parsed, Detection.of(extract_triples(parsed)).outliers
    )


def same_as_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the names that same-as links identify as the same entity."""
    return linked.find_same_as_clusters(read_triples(spark, folder))


def outlier_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the subject's same-as aliases confirm or contradict each outlier."""
    detection = build_graph_detection(spark, folder)
    outliers, clusters = run_concurrently(
        spark, lambda: detection.outliers, lambda: same_as_clusters(spark, folder)
    )
    return linked.cross_check_outliers(outliers, detection.placed_facts, clusters)


def outlier_impact_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subjects with outliers, weighted by graph centrality."""
    outliers, weights = run_concurrently(
        spark,
        lambda: build_graph_detection(spark, folder).outliers,
        lambda: linked.compute_importance(read_triples(spark, folder)),
    )
    return linked.compute_outlier_impact(outliers, weights)
