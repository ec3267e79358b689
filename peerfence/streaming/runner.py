"""Shared support for streaming jobs: file sources, checkpoints and exactly-once micro-batches.

Changes are processed however late they arrive, so no watermark could evict Spark's own state.
Jobs keep their state in Parquet tables instead, where it grows in storage and not on executors.
Writes are idempotent per batch ID, so Spark can safely replay a batch.
Tables are partitioned by day or by key hash, and each batch reads only the affected partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerfence.sources.batched import BatchedTable
from peerfence.sources.tables import SCHEMAS
from peerfence.staging import staging_scope

DEFAULT_BATCH_BYTES = 64 * 2**30


class StreamingJob(ABC):
    """Base class for jobs that stream files from an input directory into tables under `folder`.

    The default input is the change feed in Parquet format.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def watch(
        self, input_dir: str, max_batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Read `input_dir` as a stream, with a soft limit of `max_batch_bytes` per micro-batch."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.schema(SCHEMAS["triple_changes"]).parquet(input_dir)

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        """Append `df` to `input_dir` in the format that `watch` reads."""
        df.write.mode("append").parquet(input_dir)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent for the latest batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger `interval` such as '5 minutes'.

        Without an interval, the job processes the available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope(self.spark):
                self.apply(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def backfill(self, batches: Iterable[DataFrame], input_dir: str) -> DataFrame:
        """Replay historical batches through `input_dir`, stopping and resuming after each one."""
        for batch_df in batches:
            self.deliver(batch_df, input_dir)
            self.start(self.watch(input_dir)).awaitTermination()
        return self.result()


def append_unseen_changes(
    table: BatchedTable, batch_id: int, changes_df: DataFrame
) -> DataFrame:
    """Deduplicate against earlier batches by `change_id`, then append and return the new rows.

    Duplicates are exact copies, so only the partitions that `changes_df` maps to are scanned.
    """
    seen_ids_df = table.read(before=batch_id, near=changes_df).select("change_id")
    duplicate_ids_df = seen_ids_df.join(
        changes_df.select("change_id"), "change_id", "left_semi"
    )
    return table.add(
        batch_id, changes_df.join(duplicate_ids_df, "change_id", "left_anti")
    )
