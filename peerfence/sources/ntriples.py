"""Read and write N-Triples files as DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.functions.columns import evaluate_once
from peerfence.functions.ntriples import (
    format_statement,
    is_blank_or_comment,
    split_statement,
    unescape,
)
from peerfence.sources.tables import TRIPLE_COLUMNS
from peerfence.staging import stage, stage_partitioned


class MalformedLineError(ValueError):
    """Raised in strict parsing when a line is not a statement, a blank line or a comment."""


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read plain or compressed UTF-8 files as `(file_name, line_text)`, splitting on LF only."""
    return to_lines_with_file_name(spark.read.text(path, lineSep="\n"))


def to_lines_with_file_name(text: DataFrame) -> DataFrame:
    """Select `(file_name, line_text)` from a batch or streaming Spark text source."""
    return text.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Append the `line_text` values to `folder` as new text files."""
    lines_df.select("line_text").write.mode("append").text(folder)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text`, adding the six triple columns and a `line_kind` column.

    `line_kind` is 'statement', 'skipped' (blank or a comment) or 'malformed'. The triple columns
    are null unless the line is a statement.
    """
    raw_parts = split_statement("line_text")
    has_escapes = F.contains("line_text", F.lit("\\"))
    parts = F.when(has_escapes, F.transform(raw_parts, unescape)).otherwise(raw_parts)
    is_statement = "parts[5] != ''"
    line_kind = (
        F.when(F.expr(is_statement), "statement")
        .when(is_blank_or_comment("line_text"), "skipped")
        .otherwise("malformed")
    )
    return (
        lines_df.withColumn("parts", evaluate_once(parts))
        .withColumn("line_kind", line_kind)
        .selectExpr(
            "* EXCEPT (parts)",
            f"IF({is_statement}, parts[0], NULL) AS subject",
            f"IF({is_statement}, parts[1], NULL) AS predicate",
            f"IF({is_statement}, parts[2], NULL) AS object",
            """CASE parts[5] WHEN '<' THEN 'iri' WHEN '_' THEN 'blank' WHEN '' THEN NULL
               ELSE 'literal' END AS object_kind""",
            "IF(endswith(parts[5], '^^'), parts[3], NULL) AS datatype",
            "IF(parts[4] != '', parts[4], NULL) AS lang",
        )
    )


def extract_triples(parsed_df: DataFrame) -> DataFrame:
    """Return the triples from parsed lines without deduplicating them."""
    return parsed_df.filter("subject IS NOT NULL").select(*TRIPLE_COLUMNS)


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines, dropping the columns added by parsing."""
    return parsed_df.filter("line_kind = 'malformed'").drop(
        "line_kind", *TRIPLE_COLUMNS
    )


def parse_and_stage_lines(
    lines_df: DataFrame, wanted: Column | None = None, section: Column | None = None
) -> DataFrame:
    """Run `parse_lines` and stage the result, keeping `line_text` only for malformed lines.

    If given, `wanted` filters the statements. Malformed lines are always kept.
    If given, `section` is added as a `section` column that partitions the staged table.
    """
    parsed_df = parse_lines(lines_df)
    is_malformed = F.expr("line_kind = 'malformed'")
    if wanted is not None:
        parsed_df = parsed_df.filter(is_malformed | wanted)
    parsed_df = parsed_df.withColumn(
        "line_text", F.when(is_malformed, F.col("line_text"))
    )
    if section is None:
        return stage(parsed_df)
    return stage_partitioned(parsed_df.withColumn("section", section), "section")


def parse_files(
    spark: SparkSession,
    path: str | list[str],
    wanted: Column | None,
    min_partitions: int,
    section: Column | None = None,
) -> DataFrame:
    """Read files and apply `parse_and_stage_lines`. See `read_ntriples` for the arguments."""
    lines_df = read_lines(spark, path)
    if min_partitions > 1 and lines_df.rdd.getNumPartitions() < min_partitions:
        lines_df = lines_df.repartition(min_partitions)
    return parse_and_stage_lines(lines_df, wanted, section)


def require_well_formed(parsed_df: DataFrame) -> None:
    """Raise `MalformedLineError` with a sample line if any line is malformed."""
    for row in malformed_lines(parsed_df).take(1):
        raise MalformedLineError(f"malformed N-Triples line: {row.asDict()}")


def read_ntriples(
    spark: SparkSession,
    path: str | list[str],
    quarantine: str | None = None,
    wanted: Column | None = None,
    min_partitions: int = 1,
) -> DataFrame:
    """Read N-Triples files into a triple table. Blank node labels are shared across files.

    Args:
        spark: The Spark session.
        path: Files, directories or glob patterns.
        quarantine: A new directory for malformed lines. If omitted, they raise an error.
        wanted: A filter on the triple columns, applied before anything is written.
        min_partitions: The input is repartitioned if it has fewer partitions than this, which
            can happen with compressed files.
    """
    parsed_df = parse_files(spark, path, wanted, min_partitions)
    if quarantine is None:
        require_well_formed(parsed_df)
    else:
        malformed_lines(parsed_df).write.parquet(quarantine)
    return extract_triples(parsed_df)


def ingest_ntriples(
    spark: SparkSession, path: str | list[str], folder: str
) -> DataFrame:
    """Parse N-Triples files into a new Parquet table in one pass, and return its triples.

    The table is partitioned by `line_kind`, so malformed lines are stored in their own partition.
    """
    df = parse_lines(read_lines(spark, path)).filter(
        "line_kind IN ('statement', 'malformed')"
    )
    df = df.withColumn(
        "line_text", F.expr("IF(line_kind = 'malformed', line_text, NULL)")
    )
    df.write.partitionBy("line_kind").parquet(folder)
    saved_df = spark.read.schema(df.schema).parquet(folder)
    return extract_triples(saved_df.filter("line_kind = 'statement'"))


def write_ntriples(triples: DataFrame, folder: str) -> None:
    """Write the distinct statements of a triple table to a new directory of N-Triples files."""
    triples.select(format_statement()).distinct().write.text(folder)
