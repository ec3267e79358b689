"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

WORD = r"[^\x20\x09-\x0D]+"


def coalesce_text() -> Column:
    """Return the `text` column as a string, replacing nulls with the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(coalesce_text(), F.lit(WORD)).cast("long")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false for null ids."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return remainder.eqNullSafe(fold)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash over all columns, regardless of their types and names."""
    parts = [F.lit(seed)]
    for field in df.schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        is_primitive = (
            isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
        )
        parts += [value if is_primitive else value.cast("string"), value.isNull()]
    return F.xxhash64(*parts)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of `struct_col` into columns, replacing any with the same names.

    Using `explode` evaluates the struct once per row. With a plain projection, the optimiser would
    inline the whole expression into every downstream filter on one of its fields.
    """
    name = unused_column_name(df, "record")
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(name))
    fields = exploded_df.schema[name].dataType.names
    return exploded_df.drop(*fields).select("*", f"{name}.*").drop(name)


def format_spans(spans: Column, *fields: str) -> Column:
    """Format a struct array as a string, with colons between `fields` and commas between spans."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(parts, ",")


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Annotate `docs`, filter on `condition` and return the matching rows unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("original"), "text")
    return annotate(wrapped_df).filter(condition).select("original.*")
