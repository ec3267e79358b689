"""Input loaders and builders shared by the queries."""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from peerfence.operators.changes import publication_batches
from peerfence.operators.methods import EXACT, SimilarityMethod
from peerfence.plans.baseline import Baseline
from peerfence.plans.detection import Detection, Evidence, is_evidence
from peerfence.plans.upkeep import IncrementalGraph, IncrementalOutliers
from peerfence.sources.ntriples import (
    parse_and_stage_lines,
    extract_triples,
    write_lines,
)
from peerfence.sources.tables import read_table, read_triples
from peerfence.staging import get_shared_folder, temporary_folder, new_scratch_path

MODEL_DIR_SETTING = "spark.peerfence.modelDir"


def load_graph_evidence(spark: SparkSession, folder: str) -> Evidence:
    """Load the evidence (numeric facts and profiles) from the `triples` table."""
    return Evidence.of(read_triples(spark, folder))


def build_graph_detection(
    spark: SparkSession, folder: str, method: SimilarityMethod = EXACT
) -> Detection:
    """Build the outlier detection plan for the `triples` table."""
    return Detection(load_graph_evidence(spark, folder), method)


def build_graph_baseline(spark: SparkSession, folder: str) -> Baseline:
    """Compute and save the baseline cohorts and fences for the `triples` table."""
    return Baseline.save(
        build_graph_detection(spark, folder), new_scratch_path(spark, "baseline")
    )


def load_change_batches(
    spark: SparkSession, folder: str, num_batches: int
) -> list[tuple[int, DataFrame]]:
    """Split the `triple_changes` table into `num_batches` numbered batches."""
    return list(
        enumerate(
            publication_batches(
                read_table(spark, folder, "triple_changes"), num_batches
            )
        )
    )


def build_merged_graph(
    spark: SparkSession, folder: str, batches: Iterable[tuple[int, DataFrame]]
) -> IncrementalGraph:
    """Initialise a stored graph from the `triples` table and merge the change batches into it."""
    graph = IncrementalGraph(spark, new_scratch_path(spark, "graph"))
    graph.initialise(read_triples(spark, folder))
    for batch_no, batch_df in batches:
        graph.merge(batch_no, batch_df)
    return graph


def build_incremental_outliers(
    spark: SparkSession, folder: str, batches: Iterable[tuple[int, DataFrame]]
) -> IncrementalOutliers:
    """Save the outliers of the `triples` table and update them with each change batch."""
    outliers = IncrementalOutliers(spark, new_scratch_path(spark, "outliers"))
    outliers.initialise(read_triples(spark, folder))
    for batch_no, batch_df in batches:
        outliers.merge(batch_no, batch_df)
    return outliers


def get_vocabulary_folder(spark: SparkSession, folder: str) -> str:
    """Return a data folder's vocabulary path. Unlike scratch tables, it persists across runs."""
    model_dir = (
        spark.conf.get(MODEL_DIR_SETTING, None)
        or f"{get_shared_folder(spark)}/peerfence-models"
    )
    return f"{model_dir}/vocabulary-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def load_parsed_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the `dump_lines` table, keeping the rows relevant to outlier detection."""
    return parse_and_stage_lines(read_table(spark, folder, "dump_lines"), is_evidence())


def load_dump_evidence(spark: SparkSession, folder: str) -> Evidence:
    """Load the evidence (numeric facts and profiles) from the `dump_lines` table."""
    return Evidence.of(extract_triples(load_parsed_dump(spark, folder)))


@contextmanager
def dump_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Write `dump_lines` as N-Triples files to a temporary folder and yield its path."""
    with temporary_folder(spark, "dump") as path:
        write_lines(read_table(spark, folder, "dump_lines"), path)
        yield path
