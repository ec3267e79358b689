"""General-purpose column helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains an exact match for any of `substrings`."""
    conditions = [F.contains(text, F.lit(substring)) for substring in substrings]
    return reduce(or_, conditions) if conditions else F.lit(False)


def digest(*expressions: str) -> Column:
    """Hash SQL expressions into a 16-byte surrogate for a wide key. Nulls are skipped."""
    values = ", ".join(expressions)
    hash_exprs = (f"lpad(hex(xxhash64({seed}, {values})), 16, '0')" for seed in (1, 2))
    return F.expr(f"unhex({' || '.join(hash_exprs)})")


def evaluate_once(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(column))
