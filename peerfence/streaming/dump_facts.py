"""Build the fact table of a dump incrementally as its files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators.facts import (
    FACT_COLUMNS,
    FACT_KEY,
    is_measurement_triple,
    extract_fact_keys,
    with_value,
)
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources import ntriples
from peerfence.sources.batched import BatchedTable
from peerfence.streaming.runner import DEFAULT_BATCH_BYTES, StreamingJob


def _sum_line_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*FACT_KEY).agg(F.expr("sum(n_lines) AS n_lines"))


class DumpFacts(StreamingJob):
    """Maintains one row per fact in the ingested N-Triples files, with its source line count."""

    def __init__(
        self, spark: SparkSession, folder: str, terms: GraphTerms = EXAMPLE_TERMS
    ):
        super().__init__(spark, folder)
        self._terms = terms
        self._facts = BatchedTable(
            spark,
            f"{folder}/facts",
            "subject string, property string, lexical string, n_lines long",
            fold=_sum_line_counts,
        )
        self.malformed_lines = BatchedTable(
            spark, f"{folder}/malformed_lines", "file_name string, line_text string"
        )

    def watch(
        self, input_dir: str, max_batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        return ntriples.to_lines_with_file_name(reader.text(input_dir, lineSep="\n"))

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        ntriples.write_lines(df, input_dir)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = ntriples.parse_and_stage_lines(
            batch_df, is_measurement_triple(self._terms)
        )
        self.malformed_lines.add(batch_id, ntriples.malformed_lines(parsed_df))
        facts_df = extract_fact_keys(parsed_df, self._terms).selectExpr(
            "*", "1L AS n_lines"
        )
        self._facts.add(batch_id, _sum_line_counts(facts_df))

    def result(self) -> DataFrame:
        """Return `(subject, property, lexical, value, n_lines)`."""
        return with_value(self._facts.read()).select(*FACT_COLUMNS, "n_lines")
