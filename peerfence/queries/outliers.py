"""Queries for comparison groups, fences and outliers, with default and alternative peer groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators import quartiles
from peerfence.operators.facts import FACT_COLUMNS
from peerfence.operators.fences import iqr_outliers
from peerfence.operators.methods import Hashing, Vocabulary
from peerfence.operators.peeling import find_outliers_iteratively
from peerfence.plans import families, hierarchy, variants
from peerfence.plans.detection import GROUP_KEY, Detection, Evidence
from peerfence.queries.inputs import build_graph_detection, load_graph_evidence
from peerfence.settings import DEFAULT_FENCES, GraphTerms
from peerfence.sources.tables import read_table, read_triples
from peerfence.staging import save_table, new_scratch_path

_GROUP_STATS_COLUMNS = ["cohort_id", "n", "lower", "upper"]


def comparison_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact assigned to a cohort, with the size of its comparison group."""
    return build_graph_detection(spark, folder).comparison_groups


def cohort_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts per cohort and numeric property."""
    facts_df = build_graph_detection(spark, folder).cohort_facts
    return facts_df.groupBy(*GROUP_KEY).agg(F.count("*").alias("n"))


def large_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (cohort, property) groups with enough facts for outlier detection."""
    return cohort_properties(spark, folder).filter(f"n > {DEFAULT_FENCES.size_limit}")


def group_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles per cohort and property, regardless of group size."""
    return quartiles.compute_group_quartiles(
        build_graph_detection(spark, folder).cohort_facts, GROUP_KEY
    )


def group_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles and fences for (cohort, property) groups above the size limit."""
    return build_graph_detection(spark, folder).fences


def outliers_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Save the facts outside their fences with supporting statistics, and read them back."""
    return save_table(
        build_graph_detection(spark, folder).outliers,
        new_scratch_path(spark, "outliers"),
    )


def outliers_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers using cohorts built with MinHash over hashed tokens."""
    return build_graph_detection(spark, folder, Hashing()).outliers


def outliers_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers using cohorts built with MinHash over vocabulary indices."""
    return build_graph_detection(spark, folder, Vocabulary()).outliers


def _detect_outliers(evidence: Evidence) -> DataFrame:
    return Detection(evidence).outliers.select(
        *evidence.facts.columns, *_GROUP_STATS_COLUMNS
    )


def outliers_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers after pruning generic supertypes from the profiles."""
    return _detect_outliers(variants.build_pruned_evidence(read_triples(spark, folder)))


def outliers_full_iri(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers using full IRIs as identifiers to avoid local name collisions."""
    return _detect_outliers(
        Evidence.of(read_triples(spark, folder), GraphTerms(full_iris=True))
    )


def outliers_base_units(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers across all convertible datatypes after normalising to base units."""
    units_df = read_table(spark, folder, "unit_datatypes")
    return _detect_outliers(
        variants.build_base_unit_evidence(read_triples(spark, folder), units_df)
    )


def outliers_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers after adding the subject types inferred from the class hierarchy."""
    ancestors_df = hierarchy.find_class_ancestors(
        read_table(spark, folder, "class_links")
    )
    return _detect_outliers(
        hierarchy.build_inferred_type_evidence(
            read_triples(spark, folder), ancestors_df
        )
    )


def outliers_small_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers in small groups by comparing against each subject's full neighbourhood."""
    outliers_df = variants.find_small_group_outliers(
        build_graph_detection(spark, folder)
    )
    return outliers_df.select(*FACT_COLUMNS, *_GROUP_STATS_COLUMNS)


def outliers_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers using dense communities in the similarity graph as cohorts."""
    outliers_df = families.find_community_outliers(build_graph_detection(spark, folder))
    return outliers_df.select(*FACT_COLUMNS, *_GROUP_STATS_COLUMNS)


def outliers_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers per type and count how many of the subject's types flag each fact."""
    return variants.find_outliers_by_type(load_graph_evidence(spark, folder))


def cohort_versus_global(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that are outliers only within their cohort or only across the whole property."""
    return variants.cohort_versus_global(build_graph_detection(spark, folder))


def peeled_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Remove outliers and refit until none remain, exposing those masked by more extreme values."""
    outliers_df = find_outliers_iteratively(
        build_graph_detection(spark, folder).cohort_facts, GROUP_KEY
    )
    return outliers_df.select(*FACT_COLUMNS, *_GROUP_STATS_COLUMNS, "round_no")


def approx_group_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and fences in a single pass, with a rank error well below 1%."""
    return variants.estimate_fences(build_graph_detection(spark, folder)).drop("iqr")


def approx_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the facts outside the approximate fences."""
    outliers_df = variants.estimate_outliers(build_graph_detection(spark, folder))
    return outliers_df.select(*FACT_COLUMNS, "cohort_id", "lower", "upper")


def event_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find IQR outliers per user and event type in the non-graph `events` table."""
    events_df = read_table(spark, folder, "events")
    outliers_df = iqr_outliers(events_df, ["user_id", "event_type"])
    return outliers_df.select(*events_df.columns, "n", "lower", "upper")
