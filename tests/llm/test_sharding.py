"""Tests for jump consistent hashing against the published algorithm, and for slot numbering."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from peerfence.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    uses_python_workers,
    assert_same_multiset,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    result_df = make_df(spark, "key long", [(key,) for key in keys]).select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert_same_multiset(
        result_df.collect(),
        [(k, *(reference_jump_hash(k, n) for n in shard_counts)) for k in keys],
    )
    with pytest.raises(ValueError):
        jump_hash(F.col("key"), 0)


def test_resharding_moves_proportional_share_of_keys_only_to_new_shard(spark):
    assignments = (
        spark.range(18_000)
        .select(shard_for_key("id", 8), shard_for_key("id", 9))
        .collect()
    )
    destination_shards = [after for before, after in assignments if before != after]
    assert set(destination_shards) == {8} and 1800 < len(destination_shards) < 2200


def test_slots_are_contiguous_and_independent_of_partitioning(spark, crowded_spark):
    records = (
        make_edge_case_records()
        + [(n, f"text {n}") for n in range(300)]
        + [(7, "hot")] * 150
    )
    conflicting_columns = [
        "SHARD",
        "slot",
        "order",
        "piece",
        "offset",
        "count",
        "rows",
        "slices",
    ]
    sharded_df = assign_shards(documents(spark, records, *conflicting_columns), 8)
    assert not uses_python_workers(sharded_df)
    sharded_rows = sharded_df.collect()
    assert_same_multiset(
        [row[:-2] for row in sharded_rows],
        [(*record, *["own"] * 6) for record in records],
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(slots_by_shard) == set(range(8)) and all(
        len(shards) == 1 for shards in shards_by_doc.values()
    )
    assert_same_multiset(
        assign_shards(
            documents(crowded_spark, records[::-1], *conflicting_columns), 8
        ).collect(),
        sharded_rows,
    )


def test_write_shards_round_trips_all_records(spark, tmp_path):
    records = make_edge_case_records()
    docs_df = documents(spark, records).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit(1))
    )
    write_shards(docs_df, f"{tmp_path}/shards", 3)
    assert_same_multiset(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text").collect(),
        records,
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
