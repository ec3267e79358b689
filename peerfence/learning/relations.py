"""Bivariate outlier detection, with one model per cohort and property pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.learning.scales import scaled_facts
from peerfence.operators.joins import lookup_join, with_group_aggregates
from peerfence.plans.detection import Detection
from peerfence.staging import stage

_PAIR_KEY = ["cohort_id", "property_x", "property_y"]
_MIN_RESIDUAL = 1e-6
# Values more than this many IQRs from the quartile midpoint are excluded from the joint model fit.
_MAX_INLIER_POSITION = 3
_MIN_DEVIATION = 0.1
_MAX_CORRELATION = 0.99


def _property_pairs(facts: DataFrame, measure_sql: str) -> DataFrame:
    """Pair non-null `measure_sql` values as `(subject, cohort_id, property_x, property_y, x, y)`.

    Only properties that occur exactly once for a subject are paired. This limits each subject to
    one row per pair of its cohort's tested properties, regardless of how many facts it has.
    """
    return (
        facts.groupBy("subject", "cohort_id", "property")
        .agg(F.expr(f"IF(count(*) = 1, max({measure_sql}), NULL) AS measure"))
        .filter("measure IS NOT NULL")
        .groupBy("subject", "cohort_id")
        .agg(F.expr("sort_array(collect_list(struct(property, measure))) AS measures"))
        .selectExpr("*", "posexplode(measures) AS (i, first)")
        .selectExpr(
            "subject",
            "cohort_id",
            "first.property AS property_x",
            "first.measure AS x",
            "inline(slice(measures, i + 2, size(measures))) AS (property_y, y)",
        )
    )


def relation_outliers(detection: Detection, max_std_errors: float = 3) -> DataFrame:
    """Return subjects over `max_std_errors` standard errors from their cohort's log-log fit."""
    tested_facts = detection.checked_facts.filter("n IS NOT NULL")
    points = stage(_property_pairs(tested_facts, "IF(value > 0, ln(value), NULL)"))
    models = (
        points.groupBy(*_PAIR_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            F.expr("regr_intercept(y, x) AS intercept"),
            F.expr("regr_slope(y, x) AS slope"),
        )
        .filter(f"varies AND n > {max(detection.rule.size_limit, 2)}")
    )
    residuals = lookup_join(points, stage(models), _PAIR_KEY).selectExpr(
        "subject",
        "property_x",
        "property_y",
        "cohort_id",
        "n",
        "exp(intercept + slope * x) AS expected_y",
        "y - (intercept + slope * x) AS residual",
    )
    std_error_sql = "sqrt(sum(residual * residual) / (count(*) - 2)) AS standard_error"
    return (
        with_group_aggregates(residuals, _PAIR_KEY, std_error_sql)
        .filter(
            f"abs(residual) > greatest({_MIN_RESIDUAL}, {max_std_errors} * standard_error)"
        )
        .select(*residuals.columns)
    )


def joint_scores(detection: Detection, significance: float = 0.001) -> DataFrame:
    """Compute a multivariate anomaly score for each subject.

    Fits a bivariate normal distribution per cohort and property pair, so missing properties need
    no imputation. `score` is the root mean square of the subject's Mahalanobis distances, scaled
    to about 1 for a typical subject. `property_x` and `property_y` identify its most anomalous
    pair, and `flagged` indicates whether that pair's `worst_distance` is significant at level
    `significance` after a Bonferroni correction for `n_pairs` comparisons.
    """
    points = stage(_property_pairs(scaled_facts(detection), "position"))
    correlation_sql = (
        "coalesce(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), 0)"
    )
    models = (
        points.filter(f"greatest(abs(x), abs(y)) <= {_MAX_INLIER_POSITION}")
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"avg({axis}) AS mean_{axis}") for axis in "xy"),
            *(
                F.expr(f"greatest(std({axis}), {_MIN_DEVIATION}) AS sd_{axis}")
                for axis in "xy"
            ),
            F.expr(f"{_MAX_CORRELATION} * {correlation_sql} AS r"),
        )
        .filter(f"n > {detection.rule.size_limit}")
    )
    return (
        lookup_join(points, stage(models), _PAIR_KEY)
        .selectExpr("*", "(x - mean_x) / sd_x AS u", "(y - mean_y) / sd_y AS v")
        .selectExpr("*", "(u * u - 2 * r * u * v + v * v) / (1 - r * r) AS squared")
        .groupBy("subject", "cohort_id")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("sqrt(avg(squared) / 2) AS score"),
            F.expr("max(struct(squared, property_x, property_y)) AS worst"),
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.property_x",
            "worst.property_y",
            "sqrt(worst.squared) AS worst_distance",
            f"n_pairs * exp(-worst.squared / 2) < {significance} AS flagged",
        )
    )
