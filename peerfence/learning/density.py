"""Outlier detection by kernel density estimation, for skewed and multimodal groups.

Each group's values are binned and smoothed with a triangular kernel. The bin width is selected per
group from several candidates by maximizing the leave-one-out likelihood. Only bin counts are
shuffled, so this scales to groups of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.learning.scales import scaled_facts
from peerfence.operators.facts import FACT_COLUMNS
from peerfence.operators.joins import lookup_join
from peerfence.plans.detection import GROUP_KEY, Detection
from peerfence.staging import stage

# Bin index at the finest level. The divisor is the bin width in IQRs, which doubles at each level.
_FINEST_BIN = "floor(position / (0.05 * pow(n, -0.2)))"
_NUM_LEVELS = 4
_KERNEL_RADIUS = 4
# Pseudocount that gives an isolated value a small but nonzero density.
_SELF_SUPPORT = 0.2


def density_outliers(
    detection: Detection, max_relative_density: float = 0.02
) -> DataFrame:
    """Return facts whose density is below `max_relative_density` times their group's mean density.

    Unlike IQR fences, this detects values between two modes and does not flag a long, smooth tail.
    Returns the fact columns plus `cohort_id`, `n` and `relative_density`.
    """
    binned = scaled_facts(detection).withColumn("finest_bin", F.expr(_FINEST_BIN))
    bins = stage(_smoothed_bins(binned))
    floor_sql = f"{_SELF_SUPPORT} / {2 ** (_NUM_LEVELS - 1)}"
    best_fits = (
        bins.groupBy(*GROUP_KEY, "level")
        .agg(
            F.expr(
                f"sum(count * ln(support / shiftleft(1, level) + {floor_sql})) AS likelihood"
            ),
            F.expr("sum(count * support) / sum(count) AS typical"),
        )
        .groupBy(*GROUP_KEY)
        .agg(F.expr("max(struct(round(likelihood, 6), level, typical)) AS best"))
        .select(*GROUP_KEY, "best.level", "best.typical")
    )
    density_sql = (
        f"(support + {_SELF_SUPPORT}) / (typical + {_SELF_SUPPORT}) AS relative_density"
    )
    finest_bins_sql = (
        "explode(sequence(shiftleft(bin, level), shiftleft(bin + 1, level) - 1))"
    )
    low_density_bins = (
        lookup_join(bins, best_fits, [*GROUP_KEY, "level"])
        .selectExpr(*GROUP_KEY, density_sql, f"{finest_bins_sql} AS finest_bin")
        .filter(F.col("relative_density") < max_relative_density)
    )
    return lookup_join(
        binned, stage(low_density_bins), [*GROUP_KEY, "finest_bin"]
    ).select(*FACT_COLUMNS, "cohort_id", "n", "relative_density")


def _smoothed_bins(binned: DataFrame) -> DataFrame:
    """Compute `count` and leave-one-out kernel weight (`support`) per level and non-empty bin."""
    max_offset = _KERNEL_RADIUS - 1
    return (
        binned.groupBy(*GROUP_KEY, "finest_bin")
        .count()
        .selectExpr("*", f"explode(sequence(0, {_NUM_LEVELS - 1})) AS level")
        .selectExpr("*", f"explode(sequence(-{max_offset}, {max_offset})) AS step")
        .groupBy(
            *GROUP_KEY, "level", F.expr("shiftright(finest_bin, level) + step AS bin")
        )
        .agg(
            F.expr("sum(count) FILTER (WHERE step = 0) AS count"),
            F.expr(f"sum(count * (1 - abs(step) / {_KERNEL_RADIUS})) - 1 AS support"),
        )
        .filter("count IS NOT NULL")
    )
