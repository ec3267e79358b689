"""Analyses of the change feed and of differences between graph releases."""

from pyspark.sql import DataFrame, SparkSession

from peerfence.plans import releases, rollback, upkeep
from peerfence.plans.baseline import Baseline
from peerfence.plans.detection import Detection
from peerfence.queries.inputs import (
    load_dump_evidence,
    load_change_batches,
    build_graph_baseline,
    build_graph_detection,
    load_graph_evidence,
    build_merged_graph,
    build_incremental_outliers,
)
from peerfence.sources.tables import read_table
from peerfence.staging import save_table, run_concurrently, new_scratch_path


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the graph, merge the change feed in batches, and return the resulting triples."""
    return build_merged_graph(
        spark, folder, load_change_batches(spark, folder, 3)
    ).triples()


def refresh_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored outliers from the change feed and return their statuses."""
    return build_incremental_outliers(
        spark, folder, load_change_batches(spark, folder, 2)
    ).changes_since_release()


def edit_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a patch that reverts the outlier edits still in effect."""
    feed = read_table(spark, folder, "triple_changes")
    patch = rollback.build_rollback_patch(feed, build_graph_baseline(spark, folder))
    return save_table(patch, new_scratch_path(spark, "patch"))


def outlier_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each outlier edit stayed in the graph before it was removed."""
    feed = read_table(spark, folder, "triple_changes")
    return upkeep.outlier_lifetimes(feed, build_graph_baseline(spark, folder))


def release_fact_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find the subjects and properties whose values differ between the graph and the dump."""
    old_evidence = load_graph_evidence(spark, folder)
    new_evidence = load_dump_evidence(spark, folder)
    return releases.diff_facts(old_evidence.facts, new_evidence.facts)


def release_outlier_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report which outliers persist, are new, or no longer appear in the dump."""
    new_detection = Detection(load_dump_evidence(spark, folder))
    return releases.diff_outliers(build_graph_detection(spark, folder), new_detection)


def release_cohort_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the graph's cohorts split, merge or are renamed in the dump."""
    new_detection = Detection(load_dump_evidence(spark, folder))
    return releases.count_cohort_transitions(
        build_graph_detection(spark, folder), new_detection
    )


def release_fence_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each group's quartile drift in the dump to reveal errors affecting whole groups."""
    return releases.compute_fence_drift(
        build_graph_detection(spark, folder), load_dump_evidence(spark, folder).facts
    )


def release_fence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the dump's new facts against the cohorts and fences saved from the graph."""
    old_detection = build_graph_detection(spark, folder)
    baseline_path = new_scratch_path(spark, "baseline")
    new_evidence, _ = run_concurrently(
        spark,
        lambda: load_dump_evidence(spark, folder),
        lambda: Baseline.save(old_detection, baseline_path),
    )
    return releases.check_new_facts(
        Baseline.load(spark, baseline_path), old_detection.placed_facts, new_evidence
    )
