"""Extract numeric facts `(subject, property, lexical, value)` from triples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import contains_any
from peerfence.functions.names import term_name
from peerfence.functions.numbers import is_finite, is_number, looks_numeric, to_number
from peerfence.operators.joins import lookup_join
from peerfence.settings import EXAMPLE_TERMS, GraphTerms

FACT_KEY = ["subject", "property", "lexical"]
FACT_COLUMNS = [*FACT_KEY, "value"]


def has_literal_object() -> Column:
    """Return whether a triple's object is a literal."""
    return F.expr("object_kind = 'literal'")


def has_numeric_datatype(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Return whether a triple's datatype is on the numeric allow-list, or null if it has none."""
    return F.col("datatype").isin(*terms.numeric_datatypes)


def has_measurement_predicate(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Return whether a triple's predicate is not an excluded identifier predicate."""
    return ~contains_any("predicate", terms.excluded_predicates)


def is_measurement_triple(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Return whether a triple is a measurement, based on object kind, datatype and predicate."""
    return (
        has_literal_object()
        & has_numeric_datatype(terms)
        & has_measurement_predicate(terms)
    )


def is_numeric_fact(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Return whether a triple is a measurement whose object parses as a number."""
    return is_measurement_triple(terms) & is_number(F.col("object"))


def fact_key_columns(terms: GraphTerms = EXAMPLE_TERMS) -> dict[str, Column]:
    """Map each fact key column to the expression that derives it from a triple."""
    return {
        "subject": term_name("subject", terms),
        "property": term_name("predicate", terms),
        "lexical": F.col("object"),
    }


def with_value(facts: DataFrame) -> DataFrame:
    """Add a numeric `value` column parsed from `lexical`."""
    return facts.withColumn("value", to_number(F.col("lexical")))


def extract_fact_keys(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the fact key and `keep` columns of each numeric triple, without deduplicating."""
    numeric_triples = triples.filter(is_numeric_fact(terms))
    return numeric_triples.withColumns(fact_key_columns(terms)).select(*keep, *FACT_KEY)


def numeric_facts(triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS) -> DataFrame:
    """Return the distinct numeric facts in a graph.

    Facts are deduplicated by lexical form, ignoring datatype: '1' and '1.0' are two facts, while
    '1' as an integer and '1' as a double are the same fact.
    """
    return with_value(extract_fact_keys(triples, terms).distinct())


def numeric_looking_triples(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return the measurement triples whose object has a numeric suffix, even if unparsable."""
    return triples.filter(is_measurement_triple(terms) & looks_numeric(F.col("object")))


def subject_properties(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return `(subject, property)` for each numeric-looking triple, without deduplicating."""
    keyed = numeric_looking_triples(triples, terms).withColumns(fact_key_columns(terms))
    return keyed.select("subject", "property")


def rejected_numbers(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return the measurement triples that fail numeric parsing, with a reason and row count.

    The reason is 'unparsable' for malformed numbers such as '1,000', and 'not_numeric' otherwise.
    """
    text = F.col("object")
    reason = F.when(looks_numeric(text), "unparsable").otherwise("not_numeric")
    return (
        triples.filter(is_measurement_triple(terms) & ~is_number(text))
        .groupBy("subject", "predicate", "object", "datatype")
        .agg(reason.alias("reason"), F.count("*").alias("n_rows"))
    )


def base_unit_facts(
    triples: DataFrame, units: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return facts converted to base units, for datatypes with a conversion `factor` in `units`.

    Facts with the same key and factor are deduplicated, keeping the minimum `datatype`.
    """
    numeric_triples = triples.filter(
        has_literal_object()
        & has_measurement_predicate(terms)
        & is_number(F.col("object"))
    )
    factors = units.filter("factor IS NOT NULL").select("datatype", "factor")
    return (
        lookup_join(numeric_triples, factors, ["datatype"])
        .withColumns(fact_key_columns(terms))
        .groupBy(*FACT_KEY, "factor")
        .agg(F.min("datatype").alias("datatype"))
        .withColumn("value", to_number(F.col("lexical")) * F.col("factor"))
        .filter(is_finite(F.col("value")))
        .drop("factor")
    )
