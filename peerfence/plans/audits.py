"""Data quality checks to run before trusting results on an unfamiliar graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import digest
from peerfence.functions.names import local_name
from peerfence.functions.numbers import is_number
from peerfence.functions.sets import types_of
from peerfence.operators import facts, features
from peerfence.operators.joins import (
    lookup_join,
    spread,
    tiled_join,
    with_group_aggregates,
)
from peerfence.operators.profiles import is_accepted_type_triple
from peerfence.settings import EXAMPLE_TERMS, SUPERTYPES, GraphTerms
from peerfence.sources.ntriples import (
    malformed_lines,
    parse_and_stage_lines,
    require_well_formed,
)
from peerfence.sources.tables import TRIPLE_COLUMNS
from peerfence.staging import stage, stage_measured

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def validate_dump(
    lines: DataFrame, quarantine_dir: str, strict: bool = False
) -> DataFrame:
    """Count each file's statements, distinct statements, skipped lines and malformed lines.

    Args:
        lines: `(line_id, file_name, line_text)` rows.
        quarantine_dir: Output directory for malformed rows. Must not already exist.
        strict: Raise `MalformedLineError` if any rows are malformed, after quarantining them.
    """
    parsed = parse_and_stage_lines(lines)
    malformed_lines(parsed).write.parquet(quarantine_dir)
    if strict:
        require_well_formed(parsed)

    # Nearly all statements are unique, so repartition before deduplicating to limit task memory.
    statements = parsed.filter("line_kind = 'statement'").select(
        "file_name", *TRIPLE_COLUMNS
    )
    distinct_statements = spread(
        statements, *statements.columns, n_rows=parsed.count()
    ).distinct()
    return (
        parsed.select("file_name", "line_kind", "line_id")
        .union(distinct_statements.selectExpr("file_name", "'distinct'", "NULL"))
        .groupBy("file_name")
        .agg(
            F.expr("count_if(line_kind != 'distinct') AS n_lines"),
            F.expr("count_if(line_kind = 'statement') AS n_statements"),
            F.expr("count_if(line_kind = 'skipped') AS n_skipped"),
            F.expr("count_if(line_kind = 'malformed') AS n_malformed"),
            F.expr("count_if(line_kind = 'distinct') AS n_distinct"),
            F.expr(
                "min(line_id) FILTER (WHERE line_kind = 'malformed') AS first_bad_line_id"
            ),
        )
    )


def local_name_collisions(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Find local names shared by multiple distinct subjects, predicates or types."""
    terms_by_role = F.create_map(
        *(F.lit("subject"), "subject"),
        *(F.lit("predicate"), "predicate"),
        *(F.lit("type"), F.when(is_accepted_type_triple(terms), F.col("object"))),
    )
    return (
        triples.select(F.explode(terms_by_role).alias("term_role", "term"))
        .filter("term IS NOT NULL")
        .groupBy("term_role", "term")
        .count()
        .groupBy("term_role", local_name("term").alias("local_name"))
        .agg(
            F.expr("count(*) AS n_terms"),
            F.expr("min(term) AS least_term"),
            F.expr("sum(count) AS n_rows"),
        )
        .filter("n_terms > 1")
    )


def datatype_usage(triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS) -> DataFrame:
    """Count literals and numeric values per predicate and datatype.

    `accepted` indicates whether the combination is eligible for outlier detection.
    """
    usage = (
        triples.filter(facts.has_literal_object())
        .groupBy("predicate", F.expr("coalesce(datatype, '(none)') AS datatype"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_number(F.col("object"))).alias("n_numbers"),
        )
    )
    is_accepted = facts.has_numeric_datatype(terms) & facts.has_measurement_predicate(
        terms
    )
    return with_group_aggregates(
        stage(usage), ["predicate"], "sum(n_rows) AS n_literals"
    ).select(
        *usage.columns,
        F.expr("n_rows / n_literals AS share"),
        is_accepted.alias("accepted"),
    )


def compute_predicate_statistics(triples: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct subjects and objects per predicate.

    The input is scanned once.
    """

    def approx_distinct_count(column: str) -> Column:
        # Hash first because HLL sketches ignore empty strings.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS))

    return triples.groupBy("predicate").agg(
        F.count("*").alias("n_rows"),
        F.count_if(facts.has_literal_object()).alias("n_literals"),
        approx_distinct_count("subject").alias("est_subjects"),
        approx_distinct_count("object").alias("est_objects"),
    )


def hash_slot_collisions(
    profiles: DataFrame, num_features: int = features.DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Find tokens in the distinct profiles that hash to the same slot as another token."""
    single_tokens = features.token_counts(profiles).withColumn(
        "tokens", F.array("token")
    )
    token_slots = features.with_hashed_features(single_tokens, num_features).selectExpr(
        "token", "slots[0] AS slot", "n_subjects"
    )
    return (
        with_group_aggregates(stage(token_slots), ["slot"], "count(*) AS n_tokens")
        .filter("n_tokens > 1")
        .select("token", "slot", "n_tokens", "n_subjects")
    )


def supertype_candidates(
    profiles: DataFrame, min_percent: int = 90, supertypes: Sequence[str] = SUPERTYPES
) -> DataFrame:
    """Find types that cover at least `min_percent` of the subjects of some rarer type.

    `profiles` has one row per subject. Types that occur in exactly the same type sets form an
    equivalence class (`kind`). Classes are paired once per distinct type set, regardless of how
    many subjects have that set.
    """
    type_sets, (n_profiled, max_types_per_set) = stage_measured(
        profiles.groupBy(types_of("tokens").alias("types"))
        .count()
        .withColumn("type_set", digest("types")),
        "struct(coalesce(sum(count), 0), coalesce(max(size(types)), 0))",
    )
    exploded_types = type_sets.selectExpr(
        "type_set", "count", "explode(types) AS token"
    ).hint("merge")
    type_stats = stage(
        exploded_types.groupBy("token").agg(
            F.expr("sum(count) AS n_subjects"),
            digest(*(f"bit_xor(xxhash64({seed}, type_set))" for seed in (1, 2))).alias(
                "kind"
            ),
        )
    )
    type_classes = stage(
        lookup_join(exploded_types, type_stats, ["token"])
        .groupBy("type_set", "count", "kind", "n_subjects")
        .agg(F.expr("count(*) AS n_types"))
    )
    rarer_classes = type_classes.selectExpr(
        "type_set", "kind AS narrower", "n_subjects AS n_rarer", "n_types"
    )
    covering_classes = (
        tiled_join(
            type_classes.drop("n_types"),
            rarer_classes,
            "type_set",
            rows_per_key=max_types_per_set,
        )
        .filter("n_rarer < n_subjects")
        .groupBy("kind", "narrower", "n_rarer", "n_types")
        .agg(F.expr("sum(count) AS n_both"))
        .filter(f"100 * n_both >= {min_percent} * n_rarer")
        .groupBy("kind")
        .agg(F.expr("sum(n_types) AS n_narrower"))
    )
    return lookup_join(type_stats, covering_classes, ["kind"]).select(
        "token",
        "n_subjects",
        F.expr(f"n_subjects / {n_profiled} AS share"),
        "n_narrower",
        F.col("token").isin(*supertypes).alias("listed"),
    )
