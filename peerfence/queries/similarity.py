"""Queries for profile similarity and the resulting cohorts, components and communities."""

from pyspark.sql import DataFrame, SparkSession

from peerfence.operators import nearest
from peerfence.operators.joins import lookup_join
from peerfence.operators.methods import Exact, Hashing, MinHash, Vocabulary
from peerfence.operators.profiles import build_subject_profiles
from peerfence.operators.set_joins import find_containment_pairs
from peerfence.operators.similarity import find_neighbour_pairs, profile_sets
from peerfence.plans import coverage, families, tuning
from peerfence.queries.inputs import build_graph_detection, load_graph_evidence
from peerfence.sources.tables import read_table, read_triples


def similar_profiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Find all ordered profile pairs with sufficient overlap or identical hypernyms."""
    return find_neighbour_pairs(
        load_graph_evidence(spark, folder).profiles, Exact()
    ).selectExpr(
        "id1",
        "id2",
        "jaccard",
        "similarity",
        "n_subjects1 * n_subjects2 AS n_subject_pairs",
    )


def _find_minhash_edges(spark: SparkSession, folder: str, method: MinHash) -> DataFrame:
    """Find similar profile pairs that represent at least one pair of distinct subjects."""
    pair_count_expr = "n_subjects1 * (n_subjects2 - int(id1 = id2)) AS n_subject_pairs"
    return (
        find_neighbour_pairs(load_graph_evidence(spark, folder).profiles, method)
        .selectExpr("id1", "id2", "1 - jaccard AS distance", pair_count_expr)
        .filter("n_subject_pairs > 0")
    )


def similar_profiles_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar profile pairs using MinHash over hashed tokens."""
    return _find_minhash_edges(spark, folder, Hashing())


def similar_profiles_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar profile pairs using MinHash over vocabulary indices."""
    return _find_minhash_edges(spark, folder, Vocabulary())


def approx_similar_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar profile pairs by prefix filtering, a full-recall alternative to MinHash."""
    pairs_df = tuning.find_close_profile_pairs(
        load_graph_evidence(spark, folder).profiles
    )
    return pairs_df.selectExpr("id1", "id2", "1 - jaccard AS distance")


def pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score candidate subject pairs by overlap, hypernyms and containment."""
    pairs_df = read_table(spark, folder, "candidate_pairs")
    scored_df = families.score_pairs(
        pairs_df, build_subject_profiles(read_triples(spark, folder))
    )
    return scored_df.drop("iri1", "iri2")


def profile_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Find profiles that are a subset of another, which suggests missing types or hypernyms."""
    return find_containment_pairs(
        profile_sets(load_graph_evidence(spark, folder).profiles)
    ).selectExpr(
        "id1 AS inner_id",
        "id2 AS outer_id",
        "bigint(size2 - size1) AS n_missing",
        "jaccard",
    )


def nearest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find each profile's five nearest neighbours, excluding itself."""
    return nearest.nearest_profiles(load_graph_evidence(spark, folder).profiles)


def neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Count the profiles and subjects in each profile's closed neighbourhood."""
    totals_df = build_graph_detection(spark, folder).neighbourhoods.totals()
    return totals_df.select("profile_id", "n_subjects", "n_profiles", "n_neighbours")


def cohorts_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each eligible subject to a cohort using exact similarity."""
    return build_graph_detection(spark, folder).cohorts


def cohorts_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each subject with a neighbour to a cohort using MinHash over hashed tokens."""
    return build_graph_detection(spark, folder, Hashing()).cohorts


def cohorts_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each subject with a neighbour to a cohort using MinHash over vocabulary indices."""
    return build_graph_detection(spark, folder, Vocabulary()).cohorts


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each cohort's size, shared tokens, numeric properties and outlier count."""
    return coverage.cohort_summary(build_graph_detection(spark, folder))


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the similarity graph and count the cohorts in each."""
    return families.find_similarity_components(build_graph_detection(spark, folder))


def profile_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eligible subject's community in the similarity graph, with the community size."""
    detection = build_graph_detection(spark, folder)
    communities_df = families.detect_profile_communities(detection.neighbourhoods)
    return lookup_join(
        detection.evidence.eligible, communities_df, ["profile_key"]
    ).select("subject", "profile_id", "community_id", "n_profiles", "n_subjects")
