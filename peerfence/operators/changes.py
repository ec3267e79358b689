"""Graph change feed processing: triple inserts and deletes, which may be late or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.names import term_name
from peerfence.operators.facts import (
    is_measurement_triple,
    fact_key_columns,
    extract_fact_keys,
    with_value,
)
from peerfence.operators.joins import lookup_join, spread
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources.tables import TRIPLE_COLUMNS

_REQUIRED_COLUMNS = (
    "op",
    "changed_at",
    "subject",
    "predicate",
    "object",
    "object_kind",
)


def is_valid_change() -> Column:
    """Return whether a row is a timestamped add or delete of a complete triple. Never null."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
    return F.expr(f"{not_null_sql} AND op IN ('add', 'delete')")


def with_triple(df: DataFrame) -> DataFrame:
    """Add a `triple` struct of the six triple columns, for null-safe comparison."""
    return df.withColumn("triple", F.struct(*TRIPLE_COLUMNS))


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each triple's latest change by `(changed_at, change_id)`, ignoring arrival order."""
    latest = F.expr("max(struct(changed_at, change_id, op)) AS last")
    return (
        changes.groupBy(*TRIPLE_COLUMNS).agg(latest).select(*TRIPLE_COLUMNS, "last.*")
    )


def apply_changes(
    triples: DataFrame, last: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Merge the output of `last_changes` into `triples` and return the distinct triples.

    Adds `last_change_id`, which is null for unchanged triples. A single shuffle both deduplicates
    and applies the changes. Pass `n_rows`, an upper bound on the combined row count of both inputs,
    to keep tasks small regardless of graph size.
    """
    added_by = "IF(op = 'add', change_id, NULL) AS added_by"
    updates = last.selectExpr(*TRIPLE_COLUMNS, added_by, "op = 'add' AS stays")
    combined = updates.unionByName(
        triples.select(*TRIPLE_COLUMNS), allowMissingColumns=True
    )
    if n_rows is not None:
        combined = spread(combined, *TRIPLE_COLUMNS, n_rows=n_rows)
    return (
        combined.groupBy(*TRIPLE_COLUMNS)
        .agg(F.expr("max(added_by) AS last_change_id"), F.expr("max(stays) AS stays"))
        .filter("stays IS NOT FALSE")
        .drop("stays")
    )


def subject_names(triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS) -> DataFrame:
    """Return the distinct subject names in a table of triples or changes, as column `subject`."""
    return triples.select(term_name("subject", terms).alias("subject")).distinct()


def filter_by_subjects(
    triples: DataFrame, names: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Keep the triples or changes whose subject is in `names`, as returned by `subject_names`."""
    keyed = triples.withColumn("name", term_name("subject", terms))
    return lookup_join(keyed, names.toDF("name"), ["name"], "left_semi").drop("name")


def filter_by_facts(
    triples: DataFrame, facts: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Keep the triples or changes whose fact key matches one of the distinct `facts`."""
    key = fact_key_columns(terms)
    aliases = [f"fact_{name}" for name in key]
    keyed = triples.filter(is_measurement_triple(terms)).withColumns(
        dict(zip(aliases, key.values()))
    )
    return lookup_join(
        keyed, facts.select(*key).toDF(*aliases), aliases, "left_semi"
    ).drop(*aliases)


def numeric_inserts(
    changes: DataFrame, terms: GraphTerms = EXAMPLE_TERMS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct valid changes that add a fact, with the fact and `keep` columns."""
    inserts = changes.filter(is_valid_change()).filter("op = 'add'")
    facts = extract_fact_keys(
        inserts, terms, ["change_id", "changed_at", "editor_id", *keep]
    )
    return with_value(facts.distinct())


def publication_batches(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a change feed into `n_batches` roughly equal batches, ordered by `published_at`."""
    micros = F.unix_micros("published_at")
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = (
        changes.select(F.percentile_approx(micros, quantiles, 1000)).first()[0]
        or [0] * n_batches
    )
    batch_index = sum(((micros > bound).cast("int") for bound in bounds[:-1]), F.lit(0))
    return [changes.filter(batch_index == i) for i in range(n_batches)]
