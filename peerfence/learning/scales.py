"""Normalize skewed groups of values with an asinh transform and robust scaling."""

from pyspark.sql import DataFrame

from peerfence.operators.facts import FACT_COLUMNS
from peerfence.plans.detection import Detection

# The transform is roughly linear within this distance of zero and logarithmic beyond it.
_LINEAR_RANGE = "greatest(IF(q1 > 0 OR q3 < 0, least(abs(q1), abs(q3)) / 10, greatest(-q1, q3)), 1e-9)"
# Lower bound on a group's transformed IQR, so that constant groups can still be scaled.
_MIN_SPREAD = 0.02


def _asinh_transform_sql(value: str) -> str:
    return f"signum({value}) * asinh(least(abs({value}) / {_LINEAR_RANGE}, 1e100))"


def scaled_facts(detection: Detection) -> DataFrame:
    """Return the tested facts with `cohort_id`, `n` and `position`.

    `position` is the transformed value, scaled so that its group's quartiles are -0.5 and 0.5.
    """
    return (
        detection.checked_facts.filter("n IS NOT NULL")
        .selectExpr(
            "*",
            f"{_asinh_transform_sql('q1')} AS low",
            f"{_asinh_transform_sql('q3')} AS high",
        )
        .selectExpr(
            *FACT_COLUMNS,
            "cohort_id",
            "n",
            f"({_asinh_transform_sql('value')} - (low + high) / 2) / greatest(high - low, {_MIN_SPREAD})"
            " AS position",
        )
    )
