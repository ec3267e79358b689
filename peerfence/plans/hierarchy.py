"""Infer missing subject types from the class hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import contains_any
from peerfence.functions.names import term_name
from peerfence.operators.facts import numeric_facts
from peerfence.operators.graphs import shortest_paths
from peerfence.operators.joins import lookup_join
from peerfence.operators.profiles import eligible_profiles, with_profile_key
from peerfence.plans.detection import Evidence
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.staging import stage


def find_class_ancestors(
    class_links: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return `(source, target, n_steps)` for each class and ancestor in the type namespaces."""
    type_links = class_links.filter(
        contains_any("class_iri", terms.type_namespaces)
        & contains_any("parent_iri", terms.type_namespaces)
    )
    edges = type_links.select(
        term_name("class_iri", terms), term_name("parent_iri", terms)
    )
    return shortest_paths(edges.toDF("source", "target"))


def _find_implied_tokens(profiles: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return `(profile_key, implied)` for each distinct token set with missing ancestors."""
    tokens = profiles.select("profile_key", "tokens").distinct()
    tokens = tokens.selectExpr("profile_key", "explode(tokens) AS source")
    inherited = lookup_join(tokens, ancestors, ["source"]).select(
        "profile_key", "target", "n_steps"
    )
    return stage(
        tokens.selectExpr("profile_key", "source AS token", "0 AS n_steps")
        .union(inherited)
        .groupBy("profile_key", "token")
        .agg(F.expr("min(n_steps) AS n_steps"))
        .filter("n_steps > 0")
        .groupBy("profile_key")
        .agg(F.expr("collect_list(struct(token, n_steps)) AS implied"))
    )


def inferred_types(profiles: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return `(subject, token, n_steps)` for each ancestor missing from a subject's tokens."""
    keyed = stage(with_profile_key(profiles))
    return lookup_join(
        keyed, _find_implied_tokens(keyed, ancestors), ["profile_key"]
    ).selectExpr("subject", "inline(implied)")


def build_inferred_type_evidence(
    triples: DataFrame, ancestors: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> Evidence:
    """Build evidence in which each subject's tokens include the ancestors of its types."""
    keyed = stage(with_profile_key(eligible_profiles(triples, terms)))
    enriched = lookup_join(
        keyed, _find_implied_tokens(keyed, ancestors), ["profile_key"], "left"
    )
    tokens = F.expr("sort_array(concat(tokens, coalesce(implied.token, array())))")
    return Evidence(
        numeric_facts(triples, terms), enriched.withColumn("tokens", tokens)
    )
