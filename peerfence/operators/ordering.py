"""Running aggregates and top-N ranking for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peerfence.functions.columns import ColumnOrName
from peerfence.staging import stage

_COMBINE_EXPRS = {
    "sum": "coalesce(within_slice, 0) + coalesce(earlier_slices, 0)",
    "max": "greatest(within_slice, earlier_slices)",
    "min": "least(within_slice, earlier_slices)",
}


def _build_preceding_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: str,
    value_expr: str,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add `output_col`, the 'sum', 'max' or 'min' of SQL `value_expr` over the preceding rows.

    Preceding rows have the same `keys` and come earlier in `order_by`, which must have no ties.
    With no preceding rows, 'sum' gives 0 and the others give null.

    This acts as a window function whose groups may span tasks. Rows are range-partitioned, each
    partition is scanned independently, and a group's aggregate from earlier partitions is merged in.
    """
    aggregate = F.expr(f"{agg_func}({value_expr})")
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"ordered_group": group_key, "slice_no": F.spark_partition_id()}
        )
    )
    partition_keys = ["ordered_group", "slice_no"]
    preceding_agg = F.expr(f"{agg_func}(total)").over(
        _build_preceding_window(["ordered_group"], ["slice_no"])
    )
    # Only a partition's first group can start in an earlier one, giving at most one row per partition.
    carryover = (
        partitioned.groupBy(*partition_keys)
        .agg(aggregate.alias("total"))
        .select(*partition_keys, preceding_agg.alias("earlier_slices"))
        .filter("earlier_slices IS NOT NULL")
    )
    return (
        partitioned.withColumn(
            "within_slice",
            aggregate.over(_build_preceding_window(partition_keys, order_by)),
        )
        .join(F.broadcast(carryover), partition_keys, "left")
        .select(*df.columns, F.expr(f"{_COMBINE_EXPRS[agg_func]} AS {output_col}"))
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `rank_no`.

    Spark also applies the limit before the shuffle, so a large group is never sent whole to one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {n}")
