"""Materialize intermediate DataFrames on the cluster's shared storage.

Results that are reused across steps or iterations are written as Parquet under
`spark.checkpoint.dir`. This protects them from executor loss, truncates their lineage, and lets
Spark base broadcast decisions on their actual size instead of an estimate.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.peerfence.taskRows"
DEFAULT_TASK_ROWS = 250_000
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 4

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may sort or hold. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    app_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if app_key not in _application_folders:
        scratch_dir = f"{app_key[1]}/peerfence-{uuid.uuid4().hex}"
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _application_folders[app_key] = scratch_dir
    return f"{_application_folders[app_key]}/{purpose}-{uuid.uuid4().hex}"


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, path = resolve_hadoop_path(spark, own_folder)
    fs.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it when the block exits."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        _delete_folder(spark, temp_dir)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in the block on exit. Callers must save their own results."""
    with temporary_folder(spark, "scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. `path` must not exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_stage_path(spark: SparkSession) -> str:
    scope_dir = _scope_folder.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "stage")
    )


def save_with_metric(
    rows: DataFrame, path: str, agg_expr: str
) -> tuple[DataFrame, Any]:
    """Write `rows` with `save_table` and compute a SQL aggregate in the same pass."""
    observation = Observation()
    saved_df = save_table(
        rows.observe(observation, F.expr(f"{agg_expr} AS measure")), path
    )
    return saved_df, observation.get["measure"]


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` as a scratch table and return it."""
    return save_table(rows, _new_stage_path(rows.sparkSession))


def stage_measured(
    rows: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Stage `rows` and compute a SQL aggregate in the same pass."""
    return save_with_metric(rows, _new_stage_path(rows.sparkSession), agg_expr)


def stage_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Stage `rows` partitioned by a low-cardinality column to enable partition pruning.

    Uses concurrent output writers to avoid a sort, unless the session is configured otherwise.
    """
    spark = rows.sparkSession
    path = _new_stage_path(spark)
    is_conf_unset = spark.conf.get(_OPEN_FILES_SETTING, None) is None
    if is_conf_unset:
        spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        rows.write.partitionBy(partition_col).parquet(path)
    finally:
        if is_conf_unset:
            spark.conf.unset(_OPEN_FILES_SETTING)
    return spark.read.schema(rows.schema).parquet(path)


class IterationStager:
    """Stages the result of each loop iteration, then deletes the previous one."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def stage_measured(self, rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
        """Stage `rows` and compute a SQL aggregate, then delete the previous call's table."""
        path = _new_stage_path(rows.sparkSession)
        result = save_with_metric(rows, path, agg_expr)
        if self._latest:
            _delete_folder(rows.sparkSession, self._latest)
        self._latest = path
        return result


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps, one per thread, so their Spark jobs overlap. Return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
