"""Tests for staging tables, versioned directories and batched tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from peerfence.plans.upkeep import IncrementalGraph
from peerfence.sources.batched import BatchedTable, KeyedTable, partition_by_hash
from peerfence.sources.versions import VersionStore
from peerfence.staging import (
    TASK_ROWS_SETTING,
    IterationStager,
    get_shared_folder,
    stage,
    stage_measured,
    staging_scope,
)
from tests.helpers import graph, rows, make_df, towns

SCHEMA = "key string, n long"


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_staged_tables_are_written_to_shared_folder(spark):
    staged_df, total = stage_measured(spark.range(5), "sum(id)")
    assert total == 10
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in get_input_files(staged_df)
    )


def test_staging_scope_deletes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_files = get_input_files(stage(spark.range(3)))
    assert scoped_files and not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_iteration_stager_keeps_only_latest_state(spark):
    stager = IterationStager()
    first_df, _ = stager.stage_measured(spark.range(3), "sum(id)")
    first_files = get_input_files(first_df)
    second_df, total = stager.stage_measured(
        first_df.selectExpr("2 * id AS id"), "sum(id)"
    )
    assert (total, second_df.count()) == (6, 3) and not any(
        path.exists() for path in first_files
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_uncommitted_version_is_never_current(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.writing() as version:
        spark.range(1).write.parquet(version.path)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        store.current()


def test_batch_writes_are_idempotent_across_snapshots(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = BatchedTable(spark, str(tmp_path), SCHEMA, sum_by_key, merge_every=2)
    assert rows(table.read()) == []
    for batch_no in (0, 1, 1, 2, 0, 4, 5):
        table.add(batch_no, make_df(spark, SCHEMA, [("a", 10**batch_no)]))
    assert rows(table.read()) == [("a", 110111)]
    assert rows(table.read(before=4)) == [("a", 111)]
    assert len({path.parent for path in get_input_files(table.read())}) == 2
    with pytest.raises(ValueError, match="out of order"):
        table.add(3, make_df(spark, SCHEMA, []))


def test_keyed_table_inserts_updates_and_deletes_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        0,
        make_df(
            spark, SCHEMA, [("kept", 1), ("changed", 1), ("gone", 1), ("apart", 1)]
        ),
    )
    new_df = make_df(spark, SCHEMA, [("kept", 1), ("changed", None), ("added", 2)])
    table.replace(1, table.read().filter("key != 'apart'"), new_df)
    assert dict(rows(table.read())) == {
        "kept": 1,
        "changed": None,
        "added": 2,
        "apart": 1,
    }
    table.upsert(2, make_df(spark, SCHEMA, [("gone", 3)]))
    assert dict(rows(table.read()))["gone"] == 3


def test_lookup_after_forty_batches_reads_compacted_folders_and_prunes_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1")
    table = BatchedTable(
        session, str(tmp_path), SCHEMA, partitioning=partition_by_hash("key")
    )
    for batch_no in range(41):
        table.add(
            batch_no, make_df(session, SCHEMA, [(f"key{batch_no % 5}", batch_no)])
        )
    keys_df = make_df(spark, "key string", [("key0",)])
    result_df = BatchedTable(
        spark, str(tmp_path), SCHEMA, partitioning=partition_by_hash("key")
    ).read(near=keys_df)
    assert sorted(rows(result_df.filter("key = 'key0'"))) == [
        ("key0", n) for n in range(0, 41, 5)
    ]
    assert (
        len(get_input_files(result_df)) == 6
        and len({path.parent.name for path in get_input_files(result_df)}) == 2
    )
    assert len(get_input_files(table.read())) > 15
    assert table.read(before=33, near=keys_df).filter("key = 'key0'").count() == 7
    compacted_paths = [str(path) for path in tmp_path.glob("*/*/merged")]
    assert spark.read.parquet(*compacted_paths, recursiveFileLookup=True).count() == 40


def test_tombstone_survives_compaction_that_excludes_the_deleted_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    early_df, late_df = (
        make_df(spark, SCHEMA, [(key, 1)]) for key in ("early", "late")
    )
    for batch_no in range(16):
        if batch_no == 8:
            table.replace(batch_no, early_df, late_df)
        else:
            table.upsert(batch_no, early_df if batch_no < 8 else late_df)
    assert rows(table.read()) == [("late", 1)]


def test_large_release_is_written_once_and_deduplicated_on_read(
    crowded_spark, tmp_path
):
    triples = towns(range(10))
    store = IncrementalGraph(crowded_spark, str(tmp_path))
    for _ in range(2):
        store.initialise(graph(crowded_spark, [*triples, triples[0]]))
    files = [str(path) for path in tmp_path.rglob("*.parquet")]
    assert all("/part=" in path for path in files)
    assert crowded_spark.read.parquet(*files).count() == 21
    assert rows(store.release()) == rows(graph(crowded_spark, triples))
    assert rows(store.triples().drop("last_change_id")) == rows(store.release())
