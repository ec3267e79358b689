"""The text report: one `(subject,property,lexical)` line per outlier, in no particular order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.sources.publishing import Draft, get_published_path


def report_line() -> Column:
    """Format a fact for display only: line breaks become spaces and nothing is escaped."""
    line = F.expr("concat('(', subject, ',', property, ',', lexical, ')')")
    return F.translate(line, "\r\n", "  ")


def write_report(outliers_df: DataFrame, draft: Draft) -> None:
    """Write the report to a draft, producing an empty file if there are no outliers."""
    draft.write("report", outliers_df.select(report_line().alias("value")), "text")


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read `<output>/report` as a `report_line` column. The output must be marked complete."""
    return spark.read.text(
        get_published_path(spark, output, "report"), lineSep="\n"
    ).toDF("report_line")
