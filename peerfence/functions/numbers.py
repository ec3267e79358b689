"""Parse numbers from literal text.

The patterns never backtrack, so matching takes linear time even on very long literals.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_NUMERIC_SUFFIX = r"[\p{Nd}.][^\p{L}\p{Nd}.]*+\z"


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(value) <= sys.float_info.max


def to_number(text: Column) -> Column:
    """Cast a string accepted by `is_number` to the nearest double."""
    return text.try_cast("double")


def is_number(text: Column) -> Column:
    """Check whether `text` is a finite ASCII decimal, such as '+7', '5.', '.5' or ' 1.0E-3 '."""
    return text.rlike(_DECIMAL) & is_finite(to_number(text))


def looks_numeric(text: Column) -> Column:
    """Check whether `text` has a digit or dot with no letters after it: '12%' but not '12kg'."""
    return text.rlike(_NUMERIC_SUFFIX)
