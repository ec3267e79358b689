"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

TRIPLE_COLUMNS = ["subject", "predicate", "object", "object_kind", "datatype", "lang"]
TRIPLE_SCHEMA = ", ".join(f"{name} string" for name in TRIPLE_COLUMNS)

SCHEMAS = {
    "triples": TRIPLE_SCHEMA,
    "dump_lines": "line_id long, file_name string, line_text string",
    "triple_changes": (
        "change_id long, changed_at timestamp, published_at timestamp, editor_id long, op string, "
        + TRIPLE_SCHEMA
    ),
    "fact_reviews": (
        "review_id long, subject string, predicate string, object string, verdict string, "
        "reviewed_at timestamp"
    ),
    "candidate_pairs": "pair_id long, iri1 string, iri2 string",
    "class_links": "class_iri string, parent_iri string",
    "unit_datatypes": "datatype string, base_unit string, factor double",
    "events": "event_id long, user_id long, event_type string, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `triples` table from a data directory."""
    return read_table(spark, data_dir, "triples")
