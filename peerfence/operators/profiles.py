"""Build profiles from triples. A profile is the set of a subject's types and hypernyms.

Tokens are deduplicated, so a profile's size depends on the ontology and not on how many
statements a subject has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import contains_any, digest
from peerfence.functions.names import term_name
from peerfence.functions.sets import HYPERNYM_SUFFIX, types_of
from peerfence.operators.facts import is_measurement_triple, is_numeric_fact
from peerfence.settings import EXAMPLE_TERMS, SUPERTYPES, GraphTerms

_TOKEN_SET_EXPR = "sort_array(collect_set(token)) AS tokens"


def is_hypernym_triple(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Check whether a triple assigns its subject a hypernym."""
    return F.col("predicate") == terms.hypernym_predicate


def is_type_triple(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Check whether a triple assigns its subject a class from any namespace."""
    return F.col("predicate") == terms.type_predicate


def is_accepted_type_triple(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Check whether a triple assigns its subject a class from an accepted namespace."""
    return is_type_triple(terms) & contains_any("object", terms.type_namespaces)


def is_token_triple(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Check whether a triple adds a token to its subject's profile."""
    return is_accepted_type_triple(terms) | is_hypernym_triple(terms)


def _build_token_column(terms: GraphTerms) -> Column:
    suffix = F.when(is_hypernym_triple(terms), HYPERNYM_SUFFIX)
    return F.concat_ws("", term_name("object", terms), suffix)


def extract_subject_tokens(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return one `(subject, token)` row per type or hypernym statement, including duplicates."""
    return triples.filter(is_token_triple(terms)).select(
        term_name("subject", terms).alias("subject"),
        _build_token_column(terms).alias("token"),
    )


def collect_profiles(tokens: DataFrame) -> DataFrame:
    """Aggregate to `(subject, tokens)`, with tokens deduplicated and sorted by code point."""
    return tokens.groupBy("subject").agg(F.expr(_TOKEN_SET_EXPR))


def build_subject_profiles(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Build a profile for every subject that has a type or a hypernym."""
    return collect_profiles(extract_subject_tokens(triples, terms))


def eligible_profiles(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return the profiles of subjects that also have a fact, with the fact count in `n_numbers`."""
    return get_subjects_with_facts(triples, terms).filter("size(tokens) > 0")


def get_subjects_with_facts(
    triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return every subject that has a fact, with any `tokens`, using one scan and one shuffle.

    `n_numbers` counts the subject's numeric fact triples.
    """
    is_token = is_token_triple(terms)
    return (
        triples.filter(is_token | is_measurement_triple(terms))
        .select(
            term_name("subject", terms).alias("subject"),
            F.when(is_token, _build_token_column(terms)).alias("token"),
            is_numeric_fact(terms).alias("is_fact"),
        )
        .groupBy("subject")
        .agg(F.expr(_TOKEN_SET_EXPR), F.expr("count_if(is_fact) AS n_numbers"))
        .filter("n_numbers > 0")
    )


def filter_profiles_with_facts(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter profiles as `eligible_profiles` does, using separately supplied `facts`."""
    return profiles.join(
        facts.groupBy("subject").agg(F.expr("count(*) AS n_numbers")), "subject"
    )


def explode_type_tokens(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per type `token`, excluding hypernyms."""
    return profiles.withColumn("token", F.explode(types_of("tokens"))).drop("tokens")


def prune_supertypes(
    profiles: DataFrame, supertypes: Sequence[str] = SUPERTYPES
) -> DataFrame:
    """Remove supertype tokens, count them in `n_removed`, and drop any profiles left empty."""
    remaining_tokens = F.filter("tokens", lambda token: ~token.isin(*supertypes))
    pruned = profiles.withColumns(
        {
            "tokens": remaining_tokens,
            "n_removed": (F.size("tokens") - F.size(remaining_tokens)).cast("long"),
        }
    )
    return pruned.filter("size(tokens) > 0")


def with_profile_key(profiles: DataFrame) -> DataFrame:
    """Add `profile_key`, a hash of the token set that is stable across graphs."""
    return profiles.withColumn("profile_key", digest("tokens"))


def distinct_profiles(keyed_profiles: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate by token set into `(profile_key, tokens, profile_id, n_subjects, *aggregates)`.

    `profile_id` is the minimum subject in the group. Subjects with identical tokens have identical
    neighbours, so all similarity computations run on these rows.
    """
    return keyed_profiles.groupBy("profile_key").agg(
        F.expr("any_value(tokens) AS tokens"),
        F.expr("min(subject) AS profile_id"),
        F.expr("count(*) AS n_subjects"),
        *aggregates,
    )
