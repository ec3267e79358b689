"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using built-in Spark expressions.

A row's shard depends only on its key and the number of shards, so no hash ring is needed. Going
from n to n + 1 shards moves 1/(n + 1) of the rows, all of them to the new shard.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerfence.llm.columns import row_hash, unused_column_name

# The paper's multiplier, split as high * 2^32 + low. A negative low half keeps the partial products
# from overflowing a signed long, which would raise an error in ANSI mode.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
# A key jumps about ln(n) times. The probability of exceeding this is below 1e-50 for any 32-bit n.
_MAX_JUMPS = 128
# Limits the size of the slice offset table, which is broadcast.
_MAX_SLICES = 2**20


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(2**32 - 1)


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit `key` to a shard from 0 to `n_shards` - 1, matching the published algorithm."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            next_shard.alias("ahead"),
        )

    def jump(state: Column, _: Column) -> Column:
        low = state["low"] * _MULTIPLIER_LOW + 1
        high = _low_32_bits(
            F.shiftright(low, 32)
            + _low_32_bits(state["high"] * _MULTIPLIER_LOW)
            + _low_32_bits(state["low"] * _MULTIPLIER_HIGH)
        )
        next_shard = F.floor(
            (state["ahead"] + 1) * (2.0**31 / (F.shiftright(high, 1) + 1))
        )
        next_state = make_state(high, _low_32_bits(low), state["ahead"], next_shard)
        return F.when(state["ahead"] < n_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = make_state(
        F.shiftrightunsigned(key, 32), _low_32_bits(key), zero, zero
    )
    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, initial_state, jump)["shard"].cast("int")


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the shard for column `key`. Keys hash as strings, so type widening moves no rows."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), n_shards)


def assign_shards(
    docs: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous 0-based index in the shard, in an order set by `seed`.

    To avoid numbering a whole shard in one task, shards are split into slices by row hash range. A
    first scan counts the rows per slice, and each slice's row numbers are then offset by the
    cumulative count of the preceding slices. As a result, `docs` is read twice and shuffled once,
    and slots do not depend on the number of partitions.

    Rows with the same key share a shard, as do all null keys. Duplicate rows get consecutive slots.
    Text does not affect the shard, so it may be null, empty or very long. Empty input gives empty
    output. Other columns pass through, but existing `shard` and `slot` columns are replaced.
    """
    docs = docs.drop("shard", "slot")
    order_col, slice_col, offset_col = (
        unused_column_name(docs, c) for c in ("order", "piece", "offset")
    )
    sharded_df = docs.withColumns(
        {"shard": shard_for_key(key, n_shards), order_col: row_hash(docs, seed)}
    )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(1, int(math.log2(min(32 * n_partitions, _MAX_SLICES) / n_shards)))
    sharded_df = sharded_df.withColumn(
        slice_col, F.shiftright(order_col, 64 - slice_bits)
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(slice_col))
    counts = sharded_df.groupBy("shard", slice_col).count()
    offsets = counts.select(
        "shard", slice_col, (running_total - F.col("count")).alias(offset_col)
    )
    if n_shards << slice_bits <= _MAX_SLICES:
        offsets = F.broadcast(offsets)

    position = (
        F.row_number().over(Window.partitionBy("shard", slice_col).orderBy(order_col))
        - 1
    )
    numbered_df = sharded_df.withColumn("slot", position).alias("rows")
    join_condition = [
        F.col(f"rows.{c}") == F.col(f"slices.{c}") for c in ("shard", slice_col)
    ]
    return (
        numbered_df.join(offsets.alias("slices"), join_condition)
        .select("rows.*", offset_col)
        .withColumn("slot", F.col("slot") + F.col(offset_col))
        .drop(order_col, slice_col, offset_col)
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, key: str = "doc_id", seed: int = 0
) -> None:
    """Write the `assign_shards` output as Parquet to `<path>/shard=<n>`. `path` must not exist."""
    assign_shards(docs, n_shards, key, seed).write.partitionBy("shard").parquet(path)
