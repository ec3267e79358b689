"""Exact quartiles of groups of any size.

The quantile at `p` of the sorted values `x[1..n]` lies at position `p * (n + 1)`, interpolated
between adjacent values and clamped to the group's range (definition 6 of Hyndman and Fan, 1996).
Spark's `percentile` uses a different definition, which would flag different outliers.

Only four ranks per group are needed, so a group too large for one task is never sorted. Instead,
its value range is split into slices, rows are counted per slice, and slices that contain a target
rank are split again until they are small. A slice is a row `(*keys, n, before, size, lo, hi)`:
`size` of the group's `n` values lie between `lo` and `hi`, and `before` values lie below `lo`.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.joins import lookup_join, spread, with_group_aggregates
from peerfence.operators.ordering import with_preceding_aggregate
from peerfence.staging import stage, stage_measured, task_rows

_QUARTILES = {"q1": 1, "q3": 3}
_RANK_EXPRS = {
    f"{name}_{neighbour}": f"least(n, greatest(1, {quarters} * (n + 1) div 4 + {offset}))"
    for name, quarters in _QUARTILES.items()
    for offset, neighbour in enumerate(("below", "above"))
}

# The first split uses log-scale buckets so that one extreme value cannot force all others into a
# single slice. Each later split resolves ten more of a double's 52 mantissa bits.
_LOG_BUCKET_EXPR = (
    "IF(value = 0, 0, signum(value) * floor((log2(abs(value)) + 1100) * 16))"
)
_EQUAL_WIDTH_BUCKET_EXPR = "IF(lo = hi, 0, floor((value - lo) / (hi - lo) * 1024))"

_POOL_BITS_PER_SPLIT = 5
_POOL_KEY = ["pool", "property"]
_CELL_KEY = ["bundle", "property", "cell"]


def compute_group_quartiles(
    rows: DataFrame,
    keys: Sequence[str],
    size_limit: int = 0,
    rows_per_group: float = math.inf,
) -> DataFrame:
    """Compute `(*keys, n, q1, q3)` over `value` for each group with more than `size_limit` rows.

    Values must be finite. Null keys are grouped like any other key. `rows` is scanned more than
    once unless the upper bound `rows_per_group` guarantees that every group fits in one task.
    """
    values = rows.selectExpr(*keys, "double(value) AS value")
    fits_in_task = rows_per_group <= task_rows(rows.sparkSession)
    ranked = (
        _rank_by_sorting(values, keys) if fits_in_task else _rank_by_size(values, keys)
    )
    return _interpolate_quartiles(ranked.filter(f"n > {size_limit}"), keys)


def compute_group_medians(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact `(*keys, median)` of `value`. A group's distinct values may span tasks."""
    counts = stage(rows.groupBy(*keys, "value").agg(F.expr("count(*) AS size")))
    with_totals = with_group_aggregates(counts, keys, "sum(size) AS n")
    below, above = (
        f"max(value) FILTER (WHERE {_build_contains_rank_expr(f'(n + {k}) div 2')})"
        for k in (1, 2)
    )
    return (
        with_preceding_aggregate(with_totals, "before", "sum", "size", keys, ["value"])
        .groupBy(*keys)
        .agg(F.expr(f"{below} + 0.5D * ({above} - {below}) AS median"))
    )


def estimate_group_quartiles(
    rows: DataFrame, keys: Sequence[str], size_limit: int = 0, rank_error: float = 0.002
) -> DataFrame:
    """Approximate `compute_group_quartiles` in one pass, within a relative `rank_error`."""
    sketch = F.percentile_approx("value", [0.25, 0.75], math.ceil(1 / rank_error))
    return (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS n"), sketch.alias("estimates"))
        .filter(f"n > {size_limit}")
        .selectExpr(*keys, "n", "estimates[0] AS q1", "estimates[1] AS q3")
    )


def compute_pooled_quartiles(
    values: DataFrame,
    pool_bundles: DataFrame,
    size_limit: int = 0,
    filter_pools: Callable[[DataFrame], DataFrame] = lambda pools: pools,
) -> DataFrame:
    """Compute `(pool, property, n, q1, q3)` for overlapping pools without replicating values.

    All pools of a property share one grid, built from the ranks of its distinct values. Each bundle
    is therefore aggregated once per grid cell, and a pool only sums the counts of its bundles.

    Args:
        values: `(bundle, property, value, count)` rows.
        pool_bundles: Staged `(pool, property, bundle, weight)` rows. A pool includes each value of
            a listed bundle `weight` times; negative weights correct for double counting.
        size_limit: Pools with at most this many values are excluded.
        filter_pools: Selects the pools to keep after each split. Its input includes the bounds
            `q1_least`, `q1_most`, `q3_least` and `q3_most`, which tighten with each iteration.
    """
    used_bundles = pool_bundles.select("bundle", "property").distinct()
    values = values.select("bundle", "property", "value", "count")
    values = stage(lookup_join(values, used_bundles, used_bundles.columns, "left_semi"))
    distinct = values.select("property", "value").distinct()
    grid, bits = _build_rank_grid(distinct)
    counts = stage(lookup_join(values, grid, distinct.columns).drop("value"))

    pool_bundle_cols = [*_POOL_KEY, "bundle", "weight"]
    cell_requests = pool_bundles.selectExpr(
        *pool_bundle_cols, "bigint(NULL) AS n", "0L AS before", "0L AS cell"
    )
    n_requests = pool_bundles.count()
    while True:
        next_bits = max(bits - _POOL_BITS_PER_SPLIT, 0)
        slices = _cut_pools(cell_requests, n_requests, counts, bits, next_bits).filter(
            f"n > {size_limit}"
        )
        pools, n_pools = stage_measured(
            filter_pools(_compute_pool_bounds(slices, grid, next_bits))
        )
        if next_bits == 0 or n_pools == 0:
            return _interpolate_quartiles(pools, _POOL_KEY)

        # Restrict the next iteration to the remaining pools and the values in their target cells.
        bits = next_bits
        remaining_pools = pools.select(*_POOL_KEY, "n", "slices")
        pool_bundles, n_requests = stage_measured(
            lookup_join(
                pool_bundles.select(*pool_bundle_cols), remaining_pools, _POOL_KEY
            ),
            "sum(size(slices))",
        )
        cell_requests = pool_bundles.selectExpr(
            *pool_bundle_cols, "n", "inline(slices)"
        )
        counts = counts.withColumn("cell", F.shiftright("position", bits))
        cells = cell_requests.select(*_CELL_KEY).distinct().hint("merge")
        counts = stage(lookup_join(counts, cells, _CELL_KEY, "left_semi").drop("cell"))


def _interpolate_quartiles(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Interpolate quartiles from the four `_RANK_EXPRS` values found by the `_rank_*` functions."""
    quartile_exprs = (
        f"{q}_below + {quarters} * (n + 1) % 4 / 4 * ({q}_above - {q}_below) AS {q}"
        for q, quarters in _QUARTILES.items()
    )
    return ranked.selectExpr(*keys, "n", *quartile_exprs)


def _rank_by_sorting(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the values at the target ranks by sorting. Each group must fit in one task."""
    rank_value_exprs = (
        f"sorted[int({rank}) - 1] AS {name}" for name, rank in _RANK_EXPRS.items()
    )
    return (
        values.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"), F.expr("sort_array(collect_list(value)) AS sorted")
        )
        .selectExpr(*keys, "n", *rank_value_exprs)
    )


def _rank_by_size(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the values at the target ranks by sorting small groups and splitting large ones.

    Keys are packed into a struct to make the joins null-safe.
    """
    max_task_rows = task_rows(values.sparkSession)
    keyed_values = values.select(F.struct(*keys).alias("group"), "value")
    slices, max_slice_size = stage_measured(
        keyed_values.groupBy("group")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
        )
        .filter(f"n > {max_task_rows}")
        .selectExpr("*", "0L AS before"),
        "max(n)",
    )
    if max_slice_size is None:
        return _rank_by_sorting(values, keys)
    small_group_values = lookup_join(
        keyed_values, slices, ["group"], "left_anti"
    ).select("group.*", "value")

    bucket_expr = _LOG_BUCKET_EXPR
    while max_slice_size > max_task_rows:
        slices, max_slice_size = stage_measured(
            _split_slices(keyed_values, slices, bucket_expr),
            "max(IF(lo < hi, size, 0))",
        )
        bucket_expr = _EQUAL_WIDTH_BUCKET_EXPR
    ranked_large_groups = _rank_single_value_slices(
        _split_slices(keyed_values, slices, "value"), ["group"]
    )
    return _rank_by_sorting(small_group_values, keys).union(
        ranked_large_groups.select("group.*", "n", *_RANK_EXPRS)
    )


def _rank_single_value_slices(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the values at the target ranks from slices that each hold one distinct value."""
    rank_value_exprs = (
        f"max(lo) FILTER (WHERE {_build_contains_rank_expr(rank)}) AS {name}"
        for name, rank in _RANK_EXPRS.items()
    )
    return slices.groupBy(*keys, "n").agg(*map(F.expr, rank_value_exprs))


def _build_contains_rank_expr(rank: str) -> str:
    return f"{rank} BETWEEN before + 1 AND before + size"


def _filter_quartile_slices(
    buckets: DataFrame, keys: Sequence[str], order: str = "lo"
) -> DataFrame:
    """Compute each bucket's `before` offset and keep the buckets that contain a target rank.

    On input, `before` is the offset of the bucket's parent slice.
    """
    window_spec = f"PARTITION BY {', '.join(keys)}, before ORDER BY {order}"
    with_offsets = buckets.withColumn(
        "before", F.expr(f"before + sum(size) OVER ({window_spec}) - size")
    )
    return with_offsets.filter(
        " OR ".join(map(_build_contains_rank_expr, _RANK_EXPRS.values()))
    )


def _split_slices(values: DataFrame, slices: DataFrame, bucket_expr: str) -> DataFrame:
    """Split slices by `bucket_expr`, a SQL expression that must be non-decreasing in `value`."""
    buckets = (
        lookup_join(values, slices, ["group"])
        .filter("value BETWEEN lo AND hi")
        .groupBy("group", "n", "before", F.expr(f"{bucket_expr} AS piece"))
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
        )
    )
    return _filter_quartile_slices(buckets.drop("piece"), ["group"])


def _build_rank_grid(distinct: DataFrame) -> tuple[DataFrame, int]:
    """Return the `(property, value, position)` grid and the bit width of a position.

    Positions follow value order. Each property's ranks are scaled across the position range, so
    the first split subdivides every property.
    """
    ranked = with_preceding_aggregate(
        distinct, "rank_no", "sum", "1", ["property"], ["value"]
    )
    ranked, max_rank = stage_measured(ranked, "max(rank_no)")
    bits = (max_rank or 1).bit_length()
    grid = with_group_aggregates(
        ranked, ["property"], "count(*) AS n_ranks"
    ).selectExpr("property", "value", f"rank_no * ({2**bits}L div n_ranks) AS position")
    return stage(grid), bits


def _cut_pools(
    asked: DataFrame, n_asked: int, counts: DataFrame, bits: int, finer: int
) -> DataFrame:
    """Split the grid cells in `asked`, of `2 ** bits` positions each, into cells of `2 ** finer`.

    A bundle's counts for one cell are joined to a pool as a single histogram row. Each entry packs
    a count and its subcell index into one integer. Before the first split, a pool has one cell and
    its `n` is null.
    """
    fanout = 2 ** (bits - finer)
    histograms = (
        counts.groupBy(
            "bundle", "property", F.shiftright("position", finer).alias("piece")
        )
        .agg(F.expr("sum(count) AS count"))
        .groupBy("bundle", "property", F.expr(f"piece div {fanout} AS cell"))
        .agg(F.expr(f"collect_list(count * {fanout} + piece % {fanout}) AS histogram"))
    )
    # Hint a sort-merge join: pool-to-bundle rows compress so well that Spark would otherwise
    # broadcast millions of them based on their file size.
    pool_histograms = lookup_join(asked, histograms.hint("merge"), _CELL_KEY).drop(
        "bundle"
    )
    pool_size = F.expr(f"sum(size) OVER (PARTITION BY {', '.join(_POOL_KEY)}, before)")
    buckets = (
        spread(pool_histograms, *_POOL_KEY, n_rows=n_asked)
        .withColumn("packed", F.explode("histogram"))
        .groupBy(
            *_POOL_KEY,
            "n",
            "before",
            F.expr(f"cell * {fanout} + packed % {fanout} AS cell"),
        )
        .agg(F.expr(f"sum(weight * (packed div {fanout})) AS size"))
        .withColumn("n", F.coalesce("n", pool_size))
    )
    return _filter_quartile_slices(buckets, _POOL_KEY, order="cell")


def _compute_pool_bounds(slices: DataFrame, grid: DataFrame, bits: int) -> DataFrame:
    """Return one row per pool with its `slices` and the quartile bounds they imply.

    Each `_RANK_EXPRS` column holds the minimum value of its cell, which is exact once `bits` is 0.
    """
    cell_ranges = grid.groupBy(
        "property", F.shiftright("position", bits).alias("cell")
    ).agg(F.expr("min(value) AS lo"), F.expr("max(value) AS hi"))
    agg_exprs = [
        "collect_list(struct(before, cell)) AS slices",
        *(
            f"max(lo) FILTER (WHERE {_build_contains_rank_expr(rank)}) AS {name}"
            for name, rank in _RANK_EXPRS.items()
        ),
        *(
            f"max(hi) FILTER (WHERE {_build_contains_rank_expr(_RANK_EXPRS[f'{q}_above'])}) AS {q}_most"
            for q in _QUARTILES
        ),
    ]
    return (
        lookup_join(slices, cell_ranges, ["property", "cell"])
        .groupBy(*_POOL_KEY, "n")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", *(f"{q}_below AS {q}_least" for q in _QUARTILES))
    )
