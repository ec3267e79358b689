"""Column expressions for token sets, stored as sorted arrays of distinct tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerfence.functions.columns import ColumnOrName, digest

# Appended to a hypernym's name to distinguish it from a type of the same name. Any token that
# contains it is treated as a hypernym, and every other token is a type.
HYPERNYM_SUFFIX = "hypernym"


def _filter_tokens_sql(tokens_col: str, hypernyms: bool) -> str:
    return f"filter({tokens_col}, token -> contains(token, '{HYPERNYM_SUFFIX}') = {hypernyms})"


def types_of(tokens_col: str) -> Column:
    """Return the type tokens from the set in `tokens_col`."""
    return F.expr(_filter_tokens_sql(tokens_col, hypernyms=False))


def hypernym_key(tokens_col: str) -> Column:
    """Return a hash key of the set's hypernyms, or null if it has none."""
    hypernyms_sql = _filter_tokens_sql(tokens_col, hypernyms=True)
    return F.when(F.expr(f"size({hypernyms_sql}) > 0"), digest(hypernyms_sql))


def format_token_set(tokens: ColumnOrName) -> Column:
    """Format a token set as a space-separated string in ascending order."""
    return F.concat_ws(" ", F.sort_array(tokens))
