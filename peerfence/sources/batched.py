"""Parquet tables updated incrementally by numbered batches, with exactly-once semantics.

Writes are append-only: each batch adds a folder, so replaying it after a restart is idempotent.
Reads combine the active folders (merge-on-read). Tiered compaction limits their number: every eight
batches are compacted into one folder, every eight of those into another, and so on. Over n batches,
a row is rewritten log8(n) times, and older folders are untouched between compactions. Superseded
folders are only needed for time travel, and their cleanup is left to a retention policy.

A folder that exceeds the target row count per task is partitioned, with more partitions for larger
folders. Lookups then use partition pruning to read only the partitions that match their rows.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.functions.columns import ColumnOrName
from peerfence.operators.joins import lookup_join
from peerfence.sources.versions import Version, VersionStore
from peerfence.staging import resolve_hadoop_path, save_with_metric, task_rows

_MAX_BUCKETS = 2**14

# Maps a folder's hash bucket count to its partition expression.
Partitioning = Callable[[int], Column]


def partition_by_hash(*key: ColumnOrName) -> Partitioning:
    """Partition by a hash of `key`."""
    return lambda n_buckets: F.pmod(F.xxhash64(*key), F.lit(n_buckets))


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by the UTC day of `timestamp_col`, which must not be null."""
    return lambda _: F.expr(f"unix_seconds({timestamp_col}) div 86400")


class _FolderMetadata(NamedTuple):
    """A folder's table-relative path, row count upper bound and bucket count (1: unpartitioned)."""

    path: str
    n_rows: int
    n_buckets: int


def _flatten_folders(levels: Sequence[Sequence[Sequence]]) -> list[_FolderMetadata]:
    return [_FolderMetadata(*folder) for level in levels for folder in level]


class BatchedTable:
    """A merge-on-read table that combines all batches appended so far.

    Args:
        spark: The session used for reads.
        folder: Root path of the table.
        schema: Table schema as a DDL string.
        fold: Merges rows from multiple batches, for example by summing counts per key. It must
            give the same result if some batches were already compacted, and must not merge rows
            across partitions. By default, rows are simply appended.
        partitioning: Optional partitioning scheme.
        merge_every: Number of folders on the same level that are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
        partitioning: Partitioning | None = None,
        merge_every: int = 8,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._fold = fold
        self._partitioning = partitioning
        self._merge_every = merge_every
        self._batches = VersionStore(spark, folder)

    def _stored(self, batch_no: int) -> Version | None:
        version = self._batches.latest(before=batch_no + 1)
        return version if version and version.number == batch_no else None

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return self._stored(batch_no) is not None

    def most_rows(self) -> int:
        """Return an upper bound on the row count from metadata, without scanning the data."""
        latest = self._batches.latest()
        return (
            sum(folder.n_rows for folder in _flatten_folders(latest.notes["levels"]))
            if latest
            else 0
        )

    def initialise(
        self, df: DataFrame, n_rows: int | None = None, order: Sequence[str] = ()
    ) -> None:
        """Write the initial load as batch 0. Unlike `add`, this writes the rows only once.

        Counts `df` first unless an upper bound `n_rows` is given. Each partition is sorted by the
        `order` columns so that filters on them can skip entire Parquet pages.
        """
        if self._batches.latest():
            self.add(0, df)
            return
        if n_rows is None:
            n_rows = df.count()
        with self._batches.writing(0) as batch:
            path = f"{batch.path.removeprefix(self._folder)}/rows"
            batch.notes["levels"] = [[self._write(df, n_rows, path, order)]]

    def add(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        latest = self._batches.latest()
        if latest and batch_no <= latest.number:
            if not (existing := self._stored(batch_no)):
                raise ValueError(f"batch {batch_no} is out of order")
            return self._load([f"{existing.path}/rows"])

        # `levels[k]` lists the active folders that have been compacted k times.
        levels = [*(latest.notes["levels"] if latest else []), []]
        level = next(
            k
            for k, folders in enumerate(levels)
            if len(folders) + 1 < self._merge_every
        )
        with self._batches.writing(batch_no) as batch:
            _, n_rows = save_with_metric(df, f"{batch.path}/rows", "count(*)")
            relative_path = batch.path.removeprefix(self._folder)
            to_compact = [
                _FolderMetadata(f"{relative_path}/rows", n_rows, 1),
                *_flatten_folders(levels[:level]),
            ]
            level_folders = [
                *levels[level],
                self._arranged(to_compact, f"{relative_path}/merged"),
            ]
            batch.notes["levels"] = (
                [[]] * level + [level_folders] + levels[level + 1 : -1]
            )
        return self._load([f"{batch.path}/rows"])

    def _arranged(
        self, folders: Sequence[_FolderMetadata], path: str
    ) -> _FolderMetadata:
        """Compact `folders` into `path`, or reuse a single folder that needs no partitioning."""
        n_rows = sum(folder.n_rows for folder in folders)
        if len(folders) == 1 and self._n_buckets(n_rows) == 1:
            return folders[0]
        df = self._load([self._folder + folder.path for folder in folders])
        return self._write(self._fold(df) if len(folders) > 1 else df, n_rows, path)

    def _n_buckets(self, n_rows: int) -> int:
        n_tasks = (
            math.ceil(n_rows / task_rows(self._spark)) if self._partitioning else 1
        )
        return min(2 ** (max(n_tasks, 1) - 1).bit_length(), _MAX_BUCKETS)

    def _write(
        self, df: DataFrame, n_rows: int, path: str, order: Sequence[str] = ()
    ) -> _FolderMetadata:
        n_buckets = self._n_buckets(n_rows)
        if n_buckets == 1:
            df.write.parquet(self._folder + path)
        else:
            # The rebalance hint co-locates each partition's rows but splits oversized partitions.
            df = df.withColumn("part", self._partitioning(n_buckets)).hint(
                "rebalance", "part"
            )
            if order:
                df = df.sortWithinPartitions("part", *order)
            df.write.partitionBy("part").parquet(self._folder + path)
        return _FolderMetadata(path, n_rows, n_buckets)

    def read(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the start of batch `before`.

        If `near` is given, prune the partitions that none of its rows map to.
        """
        return self._fold(self.unfolded(before, near))

    def unfolded(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the same data as `read` without applying the `fold` merge function."""
        batch = self._batches.latest(before)
        folders = _flatten_folders(batch.notes["levels"]) if batch else []
        bucket_counts = {folder.n_buckets for folder in folders} - {1}
        if near is None or not bucket_counts:
            return self._load([self._folder + folder.path for folder in folders])
        agg_exprs = (
            F.collect_set(self._partitioning(n_buckets)) for n_buckets in bucket_counts
        )
        partition_ids = dict(zip(bucket_counts, near.agg(*agg_exprs).first()))
        return self._load(
            [path for folder in folders for path in self._paths(folder, partition_ids)]
        )

    def _paths(
        self, folder: _FolderMetadata, partition_ids: dict[int, list[int]]
    ) -> list[str]:
        """Return the folder's existing paths for `partition_ids`, which is keyed by bucket count."""
        path = self._folder + folder.path
        if folder.n_buckets == 1:
            return [path]
        fs, hadoop_path = resolve_hadoop_path(self._spark, path)
        suffixes = (
            f"/part={partition_id}" for partition_id in partition_ids[folder.n_buckets]
        )
        return [
            path + suffix
            for suffix in suffixes
            if fs.exists(hadoop_path.suffix(suffix))
        ]

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


class KeyedTable:
    """A table with a unique, non-null `key` that supports batched upserts and deletes.

    It is hash-partitioned by `group`, the subset of key columns used for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        group: Sequence[str] = (),
    ):
        self._key, self._group = list(key), list(group)
        partitioning = partition_by_hash(*group) if group else None
        self._initial = BatchedTable(
            spark, f"{folder}/initial", schema, partitioning=partitioning
        )
        change_schema = f"batch_no long, removed boolean, {schema}"
        self._edits = BatchedTable(
            spark, folder, change_schema, self._latest_edits, partitioning
        )

    def _latest_edits(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key.

        Tombstones are retained because an uncompacted folder may still contain the deleted rows.
        """
        change_struct = F.struct(*changes_df.drop(*self._key).columns)
        latest_df = changes_df.groupBy(*self._key).agg(
            F.max_by(change_struct, "batch_no").alias("edit")
        )
        return latest_df.select(*self._key, "edit.*").select(*changes_df.columns)

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been applied."""
        return self._edits.has(batch_no) or (batch_no == 0 and self._initial.has(0))

    def initialise(self, df: DataFrame, n_rows: int | None = None) -> None:
        """Write rows with unique keys as batch 0, so reads only need to deduplicate later changes.

        Passing an upper bound `n_rows` avoids an extra pass to count the rows.
        """
        self._initial.initialise(df, n_rows)

    def _stored(
        self, table: BatchedTable, before: float, groups: DataFrame | None
    ) -> DataFrame:
        df = table.unfolded(before, groups)
        if groups is None:
            return df
        return lookup_join(df, groups, self._group, "left_semi").select(*df.columns)

    def read(
        self, before: float = math.inf, groups: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one preceding batch `before`, filtered to any `groups`."""
        changes_df = self._stored(self._edits, before, groups)
        upserts_df = (
            self._latest_edits(changes_df)
            .filter("NOT removed")
            .drop("batch_no", "removed")
        )
        if not self._initial.has(0):
            return upserts_df
        initial_df = self._stored(self._initial, before, groups)
        return upserts_df.unionByName(
            initial_df.join(changes_df, self._key, "left_anti")
        )

    def removed_keys(self) -> DataFrame:
        """Return the keys whose latest change is a delete, without reading the initial load."""
        return self._edits.read().filter("removed").select(*self._key)

    def edit(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Delete the keys in `df` flagged `removed`, upsert the rest, and return the changes."""
        return self._edits.add(batch_no, df.selectExpr(f"{batch_no}L AS batch_no", "*"))

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing any existing row with the same key."""
        self.edit(batch_no, df.selectExpr("false AS removed", "*"))

    def replace(self, batch_no: int, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Replace the stored rows in `old_df` with `new_df`.

        Only the inserts, updates and deletes are written and returned.
        """
        before_df, after_df = (
            df.select(*self._key, F.struct(*new_df.columns).alias(name))
            for df, name in ((old_df, "was"), (new_df, "now"))
        )
        changes_df = (
            before_df.join(after_df, self._key, "full")
            .filter("was IS DISTINCT FROM now")
            .selectExpr("coalesce(now, was) AS row", "now IS NULL AS removed")
            .selectExpr(f"{batch_no}L AS batch_no", "removed", "row.*")
        )
        return self._edits.add(batch_no, changes_df)
