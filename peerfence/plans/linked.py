"""Link analysis: cross-check outliers against same-as entities and score them by PageRank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.names import term_name
from peerfence.operators.facts import FACT_COLUMNS, FACT_KEY, has_literal_object
from peerfence.operators.graphs import connected_components, page_rank
from peerfence.operators.joins import lookup_join, with_group_aggregates
from peerfence.operators.ordering import with_preceding_aggregate
from peerfence.operators.profiles import is_type_triple, is_hypernym_triple
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.staging import stage


def find_same_as_clusters(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return `(subject, cluster_id, cluster_size)` for subjects connected by same-as links."""
    links = triples.filter(
        (F.col("predicate") == terms.same_as_predicate) & ~has_literal_object()
    )
    edges = links.select(term_name("subject", terms), term_name("object", terms)).toDF(
        "a", "b"
    )
    clusters = with_group_aggregates(
        stage(connected_components(edges)),
        ["component"],
        "min(node) AS cluster_id",
        "count(*) AS cluster_size",
    )
    return clusters.selectExpr("node AS subject", "cluster_id", "cluster_size")


def compute_importance(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Compute PageRank as `(subject, importance)`, excluding type and hypernym links."""
    source = term_name("subject", terms)
    target = term_name("object", terms)
    is_type_or_hypernym = is_type_triple(terms) | is_hypernym_triple(terms)
    is_link = F.expr("object_kind = 'iri'") & ~is_type_or_hypernym & (source != target)
    edges = triples.select(
        source.alias("source"), F.when(is_link, target).alias("target")
    )
    return page_rank(edges.distinct()).withColumnRenamed("node", "subject")


def compute_outlier_impact(outliers: DataFrame, importance: DataFrame) -> DataFrame:
    """Return `(subject, n_outliers, importance)` for each subject with an outlier.

    `importance` is the output of `compute_importance`.
    """
    counts = outliers.groupBy("subject").agg(F.expr("count(*) AS n_outliers"))
    return counts.join(importance, "subject")


def cross_check_outliers(
    outliers: DataFrame, facts: DataFrame, clusters: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each outlier with the facts of the other subjects in its same-as cluster.

    A reference fact (counted in `n_witnesses`) agrees if it is within the relative `tolerance` of
    the outlier. Counts are cluster totals minus those of the outlier's own subject. Both come from
    cumulative sums over sorted values, which avoids a pairwise join of outliers and facts.
    """
    if not 0 <= tolerance <= 0.5:
        raise ValueError(f"tolerance must be between 0 and 0.5, got {tolerance}")
    members = stage(clusters.filter("cluster_size > 1").select("subject", "cluster_id"))
    outliers = stage(outliers.select(*FACT_COLUMNS))
    # Count each fact as +1 for its cluster and -1 for its own subject.
    scope_expr = "stack(2, 1, cluster_id, -1, subject) AS (sign, scope)"
    keys = ["sign", "scope", "property"]
    queries, references = (
        lookup_join(df, members, ["subject"]).selectExpr(*FACT_COLUMNS, scope_expr)
        for df in (outliers, facts)
    )
    queries = stage(queries)
    references = lookup_join(
        references, queries.select(*keys).distinct(), keys, "left_semi"
    )
    counts = (
        _count_below_bounds(queries, references, keys, tolerance)
        .groupBy(*FACT_KEY)
        .agg(
            F.expr("sum(IF(bound = 'end', sign * n_below, 0)) AS n_witnesses"),
            F.expr(
                "sum(sign * CASE bound WHEN 'to' THEN n_below WHEN 'from' THEN -n_below END)"
                " AS n_agreeing"
            ),
        )
    )
    verdict = """CASE WHEN n_agreeing > 0 THEN 'confirmed' WHEN n_witnesses > 0 THEN 'contradicted'
                      ELSE 'unchecked' END AS verdict"""
    return (
        outliers.join(counts, FACT_KEY, "left")
        .fillna(0, ["n_witnesses", "n_agreeing"])
        .selectExpr(*FACT_KEY, "n_witnesses", "n_agreeing", verdict)
    )


def _count_below_bounds(
    queries: DataFrame, references: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return three rows per query fact, counting the reference values sorted before each `bound`.

    'from' and 'to' delimit the values within tolerance, and 'end' sorts after all values. If
    floating-point rounding puts a bound outside the tolerance, that bound is exclusive.
    """
    abs_tolerance = f"{tolerance}D * abs(value)"

    def build_bound(name: str, position: str, direction: int) -> str:
        tiebreaker = f"IF(abs(({position}) - value) <= {abs_tolerance}, {direction}, {-direction})"
        return f"struct('{name}' AS bound, {position} AS position, {tiebreaker} AS tie)"

    bounds = [
        build_bound("from", f"value - {abs_tolerance}", -1),
        build_bound("to", f"value + {abs_tolerance}", 1),
        build_bound("end", "double('inf')", 1),
    ]
    bound_rows = queries.selectExpr(
        *keys, "subject", "lexical", f"inline(array({', '.join(bounds)}))"
    )
    value_counts = references.groupBy(
        *keys, F.expr("value AS position"), F.lit(0).alias("tie")
    ).count()
    combined = value_counts.unionByName(bound_rows, allowMissingColumns=True)
    order_by = ["position", "tie", "subject", "lexical", "bound"]
    return with_preceding_aggregate(
        combined, "n_below", "sum", "count", keys, order_by
    ).filter("bound IS NOT NULL")
