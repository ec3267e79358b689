"""Export a graph with its outliers removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.facts import FACT_KEY, fact_key_columns, is_numeric_fact
from peerfence.operators.joins import lookup_join
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources.ntriples import write_ntriples
from peerfence.staging import stage


def split_graph(
    triples: DataFrame, outliers: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> tuple[DataFrame, DataFrame]:
    """Return the clean triples and those matching `outliers`. Only numeric facts are joined."""
    is_fact = F.coalesce(is_numeric_fact(terms), F.lit(False))
    fact_key = F.struct(
        *(column.alias(name) for name, column in fact_key_columns(terms).items())
    )
    numeric_triples = triples.filter(is_fact).withColumn("fact", fact_key)
    outlier_keys = stage(outliers.select(F.struct(*FACT_KEY).alias("fact")))
    inlier_triples, outlier_triples = (
        lookup_join(numeric_triples, outlier_keys, ["fact"], how).drop("fact")
        for how in ("left_anti", "left_semi")
    )
    return triples.filter(~is_fact).unionByName(inlier_triples), outlier_triples


def export_cleaned_graph(
    triples: DataFrame,
    outliers: DataFrame,
    clean_dir: str,
    outlier_dir: str,
    terms: GraphTerms = EXAMPLE_TERMS,
) -> None:
    """Write the clean and outlier triples as N-Triples files in two new directories."""
    clean_triples, outlier_triples = split_graph(triples, outliers, terms)
    write_ntriples(clean_triples, clean_dir)
    write_ntriples(outlier_triples, outlier_dir)
