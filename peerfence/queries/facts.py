"""Queries for each step of numeric fact extraction, and audits of the input triples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.functions.names import local_name
from peerfence.functions.sets import format_token_set
from peerfence.operators import facts
from peerfence.plans import audits
from peerfence.sources.tables import read_triples
from peerfence.staging import save_table, new_scratch_path


def literal_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples whose object is a literal."""
    return read_triples(spark, folder).filter(facts.has_literal_object())


def filter_datatypes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the literal triples with a supported numeric datatype."""
    return literal_triples(spark, folder).filter(facts.has_numeric_datatype())


def exclude_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples with a numeric datatype, excluding page ID predicates."""
    return filter_datatypes(spark, folder).filter(facts.has_measurement_predicate())


def numeric_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the measurement triples whose lexical form looks numeric."""
    return facts.numeric_looking_triples(read_triples(spark, folder))


def local_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples with non-literal terms shortened to the local names used in detection."""
    name_columns = {
        term: local_name(term) for term in ("subject", "predicate", "object")
    }
    literal = F.when(facts.has_literal_object(), F.col("object"))
    return read_triples(spark, folder).withColumns(
        {**name_columns, "object": literal.otherwise(name_columns["object"])}
    )


def numeric_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct numeric facts of the graph."""
    return facts.numeric_facts(read_triples(spark, folder))


def facts_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Count each subject's distinct facts and list their properties."""
    return (
        numeric_facts(spark, folder)
        .groupBy("subject")
        .agg(
            F.count("*").alias("n_facts"),
            format_token_set(F.collect_set("property")).alias("properties"),
        )
    )


def rejected_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the literals with a numeric datatype but an invalid value, with the rejection reason."""
    rejects = facts.rejected_numbers(read_triples(spark, folder))
    return save_table(rejects, new_scratch_path(spark, "rejected_numbers"))


def subject_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subject and property of each numeric-looking triple, one row per triple."""
    return facts.subject_properties(read_triples(spark, folder))


def local_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct IRIs that are treated as identical because they share a local name."""
    return audits.local_name_collisions(read_triples(spark, folder))


def datatype_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each predicate's datatypes and how many valid numbers are excluded from detection."""
    return audits.datatype_usage(read_triples(spark, folder))


def approx_predicate_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each predicate's row count and approximate distinct subject and object counts."""
    return audits.compute_predicate_statistics(read_triples(spark, folder))
