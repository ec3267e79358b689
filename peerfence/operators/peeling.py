"""Iterative outlier detection: remove outliers and refit the fences until no outliers remain."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.operators.fences import apply_fences, violated_fences, group_fences
from peerfence.operators.joins import lookup_join, union_all
from peerfence.settings import DEFAULT_FENCES, FenceRule
from peerfence.staging import stage, stage_measured, task_rows

_FIT_COLUMNS = ["round_no", "n", "lower", "upper"]


def find_outliers_iteratively(
    df: DataFrame, keys: Sequence[str], rule: FenceRule = DEFAULT_FENCES
) -> DataFrame:
    """Return outliers with the `round_no`, `n`, `lower` and `upper` of the fit that removed them.

    A group is refitted until a fit removes nothing or too few rows remain. Keys must not be null.
    """
    fits = (
        _compute_iterative_fits(df.select(*keys, "value"), keys, rule)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*_FIT_COLUMNS))).alias("fits"))
    )
    first_violation = F.inline(F.slice(violated_fences("fits"), 1, 1))
    return lookup_join(df, stage(fits), keys).select(*df.columns, first_violation)


def _compute_iterative_fits(
    values: DataFrame, keys: Sequence[str], rule: FenceRule
) -> DataFrame:
    """Fit fences iteratively. Small groups converge in one task; larger ones need a pass per fit."""
    fits = []
    for completed_rounds in count():
        group_sizes = values.groupBy(*keys).count()
        large_groups, n_large = stage_measured(
            group_sizes.where(f"count > {task_rows(values.sparkSession)}")
        )
        small_groups = (
            lookup_join(values, large_groups, keys, "left_anti")
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(value)) AS sorted"))
            .where(f"size(sorted) > {rule.size_limit}")
        )
        fits.append(
            small_groups.select(
                *keys, F.inline(_fit_sorted_values("sorted", rule, completed_rounds))
            )
        )
        if not n_large:
            break
        values = lookup_join(values, large_groups, keys, "left_semi")
        fences = stage(group_fences(values, keys, rule))
        fits.append(
            fences.withColumn("round_no", F.lit(completed_rounds + 1)).select(
                *keys, *_FIT_COLUMNS
            )
        )
        classified = apply_fences(values, fences, keys)
        groups_with_outliers = (
            classified.where("side IS NOT NULL").select(*keys).distinct()
        )
        inliers = classified.where("side IS NULL").select(*keys, "value")
        values = stage(lookup_join(inliers, groups_with_outliers, keys, "left_semi"))
    return union_all(fits)


def _fit_sorted_values(column: str, rule: FenceRule, completed_rounds: int) -> Column:
    """Iteratively fit fences to a sorted array, numbering the fits from `completed_rounds + 1`.

    The helpers are nested so that executors do not need this package installed.
    """
    size_limit, k = rule.size_limit, rule.k

    def quantile(values: np.ndarray, probability: float) -> float:
        position = probability * (len(values) + 1)
        below, above = values.take(
            [int(position) - 1, int(position)], mode="clip"
        ).tolist()
        return below + position % 1 * (above - below)

    def fit_group(values: np.ndarray) -> list[dict]:
        fits = []
        while len(values) > size_limit:
            q1 = quantile(values, 0.25)
            q3 = quantile(values, 0.75)
            lower = q1 - k * (q3 - q1)
            upper = q3 + k * (q3 - q1)
            is_outlier = (values < lower) | (values > upper)
            if not is_outlier.any():
                break
            fits.append(
                {
                    "round_no": completed_rounds + len(fits) + 1,
                    "n": len(values),
                    "lower": lower,
                    "upper": upper,
                }
            )
            values = values[~is_outlier]
        return fits

    @F.pandas_udf("array<struct<round_no: int, n: long, lower: double, upper: double>>")
    def fit_groups_udf(groups: pd.Series) -> pd.Series:
        return groups.map(fit_group)

    return fit_groups_udf(column)
