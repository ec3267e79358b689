"""Per-group outlier detection on `value` using Tukey's fences."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.numbers import is_finite
from peerfence.operators.joins import lookup_join
from peerfence.operators.quartiles import compute_group_quartiles
from peerfence.settings import DEFAULT_FENCES, FenceRule
from peerfence.staging import stage


def with_fences(
    quartiles: DataFrame, k: float | Column = DEFAULT_FENCES.k
) -> DataFrame:
    """Add `iqr` and the fences `lower` (`q1 - k * iqr`) and `upper` (`q3 + k * iqr`)."""
    margin = F.expr("q3 - q1") * k
    return quartiles.withColumns(
        {
            "iqr": F.expr("q3 - q1"),
            "lower": F.col("q1") - margin,
            "upper": F.col("q3") + margin,
        }
    )


def group_fences(
    rows: DataFrame,
    keys: Sequence[str],
    rule: FenceRule = DEFAULT_FENCES,
    rows_per_group: float = math.inf,
) -> DataFrame:
    """Return `(*keys, n, q1, q3, iqr, lower, upper)` for each group that meets the minimum size."""
    return with_fences(
        compute_group_quartiles(rows, keys, rule.size_limit, rows_per_group), rule.k
    )


def is_range_within_fences(min_col: str, max_col: str, k: float) -> Column:
    """Return whether a value range is inside the fences for all quartiles within their bounds.

    The bounds are the columns `q1_least`, `q1_most`, `q3_least` and `q3_most`. Rounding is
    monotonic, so this also holds for doubles, unless a subtraction overflows.
    """
    margin = F.expr("greatest(q3_least - q1_most, 0D)") * k
    return (
        is_finite(F.expr("q3_most - q1_least"))
        & (F.col(min_col) >= F.col("q1_most") - margin)
        & (F.col(max_col) <= F.col("q3_least") + margin)
    )


def _side_sql(lower: str, upper: str) -> str:
    """Build the SQL expression that classifies `value` as 'low', 'high' or null.

    Fences that overflowed to NaN flag nothing, even though Spark orders NaN above every number.
    """
    is_low = f"value < {lower} AND NOT isnan({lower})"
    return f"CASE WHEN {is_low} THEN 'low' WHEN value > {upper} THEN 'high' END"


def with_side(rows: DataFrame) -> DataFrame:
    """Add `side`: 'low' or 'high' if `value` is strictly outside its fences, otherwise null."""
    return rows.withColumn("side", F.expr(_side_sql("lower", "upper")))


def violated_fences(fences: str) -> Column:
    """Filter the array column `fences` to structs whose `lower` to `upper` range excludes `value`."""
    return F.expr(
        f"filter({fences}, fence -> {_side_sql('fence.lower', 'fence.upper')} IS NOT NULL)"
    )


def apply_fences(rows: DataFrame, fences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `rows` to their group's fences and add `side`. Unmatched rows get nulls."""
    return with_side(lookup_join(rows, fences, keys, "left"))


def filter_outliers(
    rows: DataFrame, fences: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows strictly outside their group's fences, with the fence columns and `side`."""
    return with_side(lookup_join(rows, fences, keys)).filter("side IS NOT NULL")


def iqr_outliers(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    rule: FenceRule = DEFAULT_FENCES,
) -> DataFrame:
    """Return the rows of any DataFrame whose `value_col` is an outlier within their `keys` group.

    The output adds the group's `n`, `q1`, `q3`, `iqr`, `lower` and `upper`, and the row's `side`.
    Null, NaN and infinite values are ignored. Null keys are grouped like any other key.
    """
    packed = rows.select(
        F.struct(*keys).alias("group_key"),
        F.col(value_col).cast("double").alias("value"),
        F.struct("*").alias("row"),
    ).filter(is_finite(F.col("value")))
    fences = stage(group_fences(packed, ["group_key"], rule))
    stat_cols = fences.drop("group_key").columns
    return filter_outliers(packed, fences, ["group_key"]).select(
        "row.*", *stat_cols, "side"
    )
