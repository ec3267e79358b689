"""Queries that build, encode and maintain subject profiles (types and hypernyms)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.functions.minhash import minhash_signature
from peerfence.functions.sets import format_token_set, types_of
from peerfence.operators import features, profiles
from peerfence.plans import audits, hierarchy
from peerfence.queries.inputs import (
    load_dump_evidence,
    load_graph_evidence,
    get_vocabulary_folder,
)
from peerfence.sources.tables import read_table, read_triples


def _format_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", format_token_set("tokens"))


def hypernym_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples that declare a hypernym."""
    return read_triples(spark, folder).filter(profiles.is_hypernym_triple())


def type_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples that declare a class from any namespace."""
    return read_triples(spark, folder).filter(profiles.is_type_triple())


def filter_type_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples that declare a class from an accepted namespace."""
    return read_triples(spark, folder).filter(profiles.is_accepted_type_triple())


def hypernym_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the subject and token from each hypernym triple."""
    return profiles.extract_subject_tokens(hypernym_triples(spark, folder))


def types_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the distinct accepted classes for each subject."""
    return _format_tokens(
        profiles.build_subject_profiles(filter_type_namespaces(spark, folder))
    )


def hypernyms_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the distinct hypernym tokens for each subject."""
    return _format_tokens(
        profiles.build_subject_profiles(hypernym_triples(spark, folder))
    )


def subject_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's set of types and hypernyms, with a count of each."""
    n_types = F.size(types_of("tokens")).cast("long")
    count_columns = {"n_types": n_types, "n_hypernyms": F.size("tokens") - n_types}
    return _format_tokens(
        profiles.build_subject_profiles(read_triples(spark, folder)).withColumns(
            count_columns
        )
    )


def eligible_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profiles of subjects with at least one numeric fact."""
    return _format_tokens(
        profiles.eligible_profiles(read_triples(spark, folder)).drop("n_numbers")
    )


def distinct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct profiles of eligible subjects, with subject and fact counts."""
    evidence = load_graph_evidence(spark, folder)
    fact_counts_df = evidence.eligible.join(
        evidence.facts.groupBy("subject").count(), "subject"
    )
    distinct_df = profiles.distinct_profiles(
        fact_counts_df, F.sum("count").alias("n_facts")
    )
    return _format_tokens(
        distinct_df.select("profile_id", "tokens", "n_subjects", "n_facts")
    )


def pruned_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's profile with generic supertypes removed."""
    profiles_df = profiles.build_subject_profiles(read_triples(spark, folder))
    return _format_tokens(profiles.prune_supertypes(profiles_df))


def supertype_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find overly generic types in the data and flag those already listed as supertypes."""
    return audits.supertype_candidates(
        profiles.build_subject_profiles(read_triples(spark, folder))
    )


def inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subject types implied by the class hierarchy but missing from the graph."""
    ancestors_df = hierarchy.find_class_ancestors(
        read_table(spark, folder, "class_links")
    )
    profiles_df = profiles.build_subject_profiles(read_triples(spark, folder))
    return hierarchy.inferred_types(profiles_df, ancestors_df)


def _load_hashed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return features.with_hashed_features(
        profiles.eligible_profiles(read_triples(spark, folder))
    )


def hashed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty hash slots of each eligible subject's profile."""
    explode_expr = "inline(arrays_zip(slots, slot_counts)) AS (slot, n_tokens)"
    return _load_hashed_profiles(spark, folder).selectExpr("subject", explode_expr)


def minhash_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three deterministic MinHash values for each eligible subject's hashed profile."""
    sketches = F.posexplode(minhash_signature("slots")).alias("table_no", "minhash")
    return _load_hashed_profiles(spark, folder).select("subject", sketches)


def hash_slot_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct tokens that hash to the same slot."""
    return audits.hash_slot_collisions(load_graph_evidence(spark, folder).profiles)


def token_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a vocabulary that maps each token to a unique index."""
    vocabulary = features.fit_vocabulary(load_graph_evidence(spark, folder).profiles)
    features.save_vocabulary(vocabulary, get_vocabulary_folder(spark, folder))
    return features.load_vocabulary(spark, get_vocabulary_folder(spark, folder))


def vocabulary_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the dump's profiles with the graph's saved vocabulary, counting unknown tokens."""
    profiles_df = load_dump_evidence(spark, folder).eligible.select("subject", "tokens")
    return features.encode_with_vocabulary(
        profiles_df, token_vocabulary(spark, folder)
    ).selectExpr(
        "subject",
        "array_join(CAST(indices AS ARRAY<STRING>), ' ') AS indices",
        "bigint(size(indices)) AS n_known",
        "n_unknown",
    )
