"""Queries that run the streaming jobs by replaying recorded input in batches."""

from pyspark.sql import DataFrame, SparkSession

from peerfence.operators.changes import publication_batches
from peerfence.queries.inputs import build_graph_baseline, load_graph_evidence
from peerfence.sources.tables import read_table, read_triples
from peerfence.staging import new_scratch_path
from peerfence.streaming.alerts import ChangeAlerts, EditorBursts, HourlyOutlierRate
from peerfence.streaming.dump_facts import DumpFacts
from peerfence.streaming.jumps import ValueJumps
from peerfence.streaming.profiles import IncrementalProfiles
from peerfence.streaming.runner import StreamingJob

_NUM_BATCHES = 3


def _backfill_change_feed(job: StreamingJob, folder: str) -> DataFrame:
    changes_df = read_table(job.spark, folder, "triple_changes")
    return job.backfill(
        publication_batches(changes_df, _NUM_BATCHES),
        new_scratch_path(job.spark, "inbox"),
    )


def stream_dump_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table incrementally, ingesting each dump file in exactly one batch."""
    lines_df = read_table(spark, folder, "dump_lines")
    batch_expr = f"pmod(hash(file_name), {_NUM_BATCHES})"
    batches = [
        lines_df.filter(f"{batch_expr} = {batch_no}")
        for batch_no in range(_NUM_BATCHES)
    ]
    job = DumpFacts(spark, new_scratch_path(spark, "facts"))
    return job.backfill(batches, new_scratch_path(spark, "inbox"))


def stream_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each edit that adds a value outside its subject's fences."""
    job = ChangeAlerts(
        spark, new_scratch_path(spark, "alerts"), build_graph_baseline(spark, folder)
    )
    return _backfill_change_feed(job, folder)


def stream_hourly_outlier_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of edits that are outliers per hour and property."""
    job = HourlyOutlierRate(
        spark, new_scratch_path(spark, "rates"), build_graph_baseline(spark, folder)
    )
    return _backfill_change_feed(job, folder)


def stream_editor_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group each editor's outlier edits into bursts that can be reverted together."""
    job = EditorBursts(
        spark, new_scratch_path(spark, "bursts"), build_graph_baseline(spark, folder)
    )
    return _backfill_change_feed(job, folder)


def stream_value_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect edits that change a subject's previous value by more than a factor of five."""
    job = ValueJumps(spark, new_scratch_path(spark, "jumps"))
    job.initialise(load_graph_evidence(spark, folder).facts)
    return _backfill_change_feed(job, folder)


def stream_profile_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Update subject profiles incrementally as types and hypernyms are added and deleted."""
    job = IncrementalProfiles(spark, new_scratch_path(spark, "profiles"))
    job.initialise(read_triples(spark, folder))
    return _backfill_change_feed(job, folder)
