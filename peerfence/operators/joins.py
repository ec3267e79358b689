"""Skew-resistant equi-joins that stay parallel when one key holds a large share of the rows."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.staging import task_rows

_NO_PARTITION_LIMIT = 2**31 - 1
_MIN_ROWS_PER_TASK = 10_000
# A tile holds about a million comparisons, which take roughly a second in one task.
_MAX_TILE_SIZE = 1024
_TILING_THRESHOLD_FACTOR = 4
# These cap the broadcast size and row replication from salting. They never affect the join result.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS_PER_KEY = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def spread(rows: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition to full parallelism before a step that multiplies rows or holds them in memory.

    Adaptive query execution (AQE) sizes partitions by input, and would run such a step in too few
    tasks. Given an upper bound `n_rows`, the partition count scales to keep rows per task bounded.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(n_rows / max(task_rows(spark), _MIN_ROWS_PER_TASK))
    return rows.repartition(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions), *keys
    )


def _reset_partitioning(rows: DataFrame) -> DataFrame:
    """Prevent the next join or aggregation from reusing the partitioning, without moving data."""
    return rows.coalesce(_NO_PARTITION_LIMIT)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per key.

    Spark broadcasts `lookup_df` if its size is under the session's threshold. Otherwise, AQE splits
    the skewed partitions of `rows`. AQE only does this when neither of the join's shuffles is
    shared, so partitioning is reset on both `lookup_df` and the result.
    """
    return _reset_partitioning(
        rows.join(_reset_partitioning(lookup_df), list(keys), how)
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a salted `lookup_join` for known hot keys, given as `(key, n_salts)` rows.

    A hot key's rows are distributed across its salts, and its lookup row is replicated to each.
    The number of salted keys is capped because they are broadcast; `lookup_join` handles the rest.
    """
    top_hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("n_salts"), key)
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(key, f"least(n_salts, {_MAX_SALTS_PER_KEY}) AS n_salts")
    )
    salted = rows.join(top_hot_keys, key, "left").selectExpr(
        "* EXCEPT (n_salts)", f"{_row_salt_sql('n_salts', rows)} AS salt"
    )
    replicated = lookup_df.join(top_hot_keys, key, "left").selectExpr(
        "* EXCEPT (n_salts)", f"{_explode_salts_sql('n_salts')} AS salt"
    )
    return lookup_join(salted, replicated, [key, "salt"], how).drop("salt")


def _row_salt_sql(n_salts_col: str, rows: DataFrame) -> str:
    """Return SQL for a salt in `[0, n_salts_col)`, hashed from the row to be stable on retries."""
    return f"pmod(xxhash64({', '.join(rows.columns)}), greatest({n_salts_col}, 1))"


def _explode_salts_sql(n_salts_col: str) -> str:
    """Return SQL that emits one row per salt in `[0, n_salts_col)`. A null count means 1."""
    return f"explode(sequence(0, greatest({n_salts_col}, 1) - 1))"


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row, avoiding a window that puts a group in one task."""
    return lookup_join(rows, rows.groupBy(*keys).agg(*map(F.expr, aggregates)), keys)


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per key on each side, as `n_left` and `n_right`."""
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    return tagged_keys.groupBy(key).agg(
        F.expr("count_if(is_left) AS n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )


def get_tile_size(spark: SparkSession) -> int:
    """Return the maximum rows per side and key that one task of a many-to-many join compares."""
    return min(_MAX_TILE_SIZE, task_rows(spark))


def may_need_tiling(spark: SparkSession, rows_per_key: float) -> bool:
    """Check whether the upper bound `rows_per_key` justifies a pass to detect hot keys."""
    return rows_per_key > _TILING_THRESHOLD_FACTOR * get_tile_size(spark)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_key: float = math.inf
) -> DataFrame:
    """Run a many-to-many inner join on DataFrames whose only common column is the join key.

    A hot key's cross product is split into tiles of bounded size that run in different tasks. Each
    record is replicated across one row or column of tiles, so each pair is joined in exactly one.
    A known upper bound on `rows_per_key` for both sides may allow hot key detection to be skipped.
    """
    join_keys = [key]
    if may_need_tiling(left.sparkSession, rows_per_key):
        tile_size = get_tile_size(left.sparkSession)
        hot_keys = (
            count_rows_per_key(left, right, key)
            .filter(f"greatest(n_left, n_right) > {tile_size}")
            .selectExpr(
                key,
                f"ceil(n_left / {tile_size}) AS rows",
                f"ceil(n_right / {tile_size}) AS columns",
            )
        )
        left = _assign_tiles(left, hot_keys, key, own="row", across="column")
        right = _assign_tiles(right, hot_keys, key, own="column", across="row")
        join_keys += ["tile_row", "tile_column"]
    # Spark's size estimate ignores exploded rows, so force a sort-merge join to avoid a broadcast.
    return (
        spread(left, *join_keys)
        .join(spread(right, *join_keys).hint("merge"), join_keys)
        .drop(*join_keys[1:])
    )


def _assign_tiles(
    df: DataFrame, hot_keys: DataFrame, key: str, own: str, across: str
) -> DataFrame:
    """Hash each row to a tile index on the `own` axis and replicate it along the `across` axis."""
    return lookup_join(df, hot_keys, [key], "left").selectExpr(
        *df.columns,
        f"{_row_salt_sql(f'{own}s', df)} AS tile_{own}",
        f"{_explode_salts_sql(f'{across}s')} AS tile_{across}",
    )
