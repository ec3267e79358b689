"""Jobs that read or write N-Triples files and reports."""

from pyspark.sql import DataFrame, SparkSession

from peerfence.operators.facts import FACT_KEY
from peerfence.operators.methods import Exact, Hashing, SimilarityMethod, Vocabulary
from peerfence.plans import audits, cleaning, job
from peerfence.queries.inputs import dump_files, build_graph_detection
from peerfence.sources.ntriples import ingest_ntriples, read_lines
from peerfence.sources.publishing import publishing
from peerfence.sources.reports import read_report, report_line, write_report
from peerfence.sources.tables import read_table, read_triples
from peerfence.staging import new_scratch_path


def ntriples_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump files into a triple table, quarantining malformed lines."""
    with dump_files(spark, folder) as source:
        return ingest_ntriples(spark, source, new_scratch_path(spark, "ingest"))


def dump_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each dump file's statements, duplicates, comments and malformed lines."""
    lines = read_table(spark, folder, "dump_lines")
    return audits.validate_dump(lines, new_scratch_path(spark, "malformed_lines"))


def _run_outlier_job(
    spark: SparkSession, folder: str, method: SimilarityMethod
) -> DataFrame:
    with dump_files(spark, folder) as source:
        outliers = job.report_outliers(
            spark, source, new_scratch_path(spark, "output"), method
        )
    return outliers.select(
        *FACT_KEY, "cohort_id", "lower", "upper", report_line().alias("report_line")
    )


def outlier_job_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dump's outliers, building cohorts with exact similarity."""
    return _run_outlier_job(spark, folder, Exact())


def outlier_job_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dump's outliers, building cohorts with MinHash over hashed tokens."""
    return _run_outlier_job(spark, folder, Hashing())


def outlier_job_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dump's outliers, building cohorts with MinHash over a fitted vocabulary."""
    return _run_outlier_job(spark, folder, Vocabulary())


def write_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the graph's outliers as a text report, and read its lines back."""
    output_path = new_scratch_path(spark, "output")
    with publishing(spark, output_path) as staging_path:
        write_report(build_graph_detection(spark, folder).outliers, staging_path)
    return read_report(spark, output_path)


def cleaned_graph_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the graph as N-Triples without its outliers, and read the cleaned lines back."""
    cleaned_path = new_scratch_path(spark, "kept")
    dropped_path = new_scratch_path(spark, "dropped")
    outliers = build_graph_detection(spark, folder).outliers
    cleaning.export_cleaned_graph(
        read_triples(spark, folder), outliers, cleaned_path, dropped_path
    )
    return read_lines(spark, cleaned_path).select("line_text")
