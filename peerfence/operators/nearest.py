"""Exact k-nearest-neighbour search over profiles, without a similarity threshold.

Generic types make almost all profiles overlap, so comparing those that share a token is quadratic.
However, among all profiles that contain a given subset of a profile, the smallest are the most
similar to it. Keeping the top few candidates per subset therefore finds every nearest neighbour
among short profiles. Pairs involving a long profile are then searched using each profile's current
k-th best score as its threshold, again considering only the top candidates.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import digest
from peerfence.operators.joins import lookup_join, union_all
from peerfence.operators.ordering import get_top_n_per_group
from peerfence.operators.set_joins import Sets, jaccard_upper_bound, explode_subsets
from peerfence.operators.similarity import profile_sets
from peerfence.staging import stage

# A short profile has at most 511 subsets.
_MAX_SHORT_PROFILE_SIZE = 9
_PAIR_COLUMNS = ["id1", "id2", "n_subjects2"]


def nearest_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return up to `k` nearest neighbours per profile as `(profile_id, rank_no, other_id, jaccard)`.

    Neighbours must share a token. Ties are broken by highest subject count, then by lowest id.
    """
    sets = profile_sets(profiles)
    initial_top_k = stage(_top_neighbours(_subset_candidates(sets, k), k))
    pairs = initial_top_k.drop("rank_no").unionByName(
        _long_profile_pairs(sets, initial_top_k, k)
    )
    return _top_neighbours(pairs, k).selectExpr(
        "id1 AS profile_id", "rank_no", "id2 AS other_id", "jaccard"
    )


def _top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.groupBy(*_PAIR_COLUMNS).agg(F.expr("max(jaccard) AS jaccard"))
    return get_top_n_per_group(
        scored, ["id1"], [F.desc("jaccard"), F.desc("n_subjects2"), "id2"], k
    )


def _subset_candidates(sets: Sets, k: int) -> DataFrame:
    """Pair each profile with the top candidates per subset, scoring that subset as their overlap.

    The score is a lower bound, and a true nearest neighbour is a top candidate for the subset that
    is the pair's full intersection. `k + 1` candidates are kept, as one may be the profile itself.
    """
    subsets = stage(
        explode_subsets(sets.rows, _MAX_SHORT_PROFILE_SIZE, F.lit(True)).select(
            "id", "size", "n_subjects", "subset_size", digest("subset").alias("subset")
        )
    )
    top_per_subset = get_top_n_per_group(
        subsets, ["subset"], ["size", F.desc("n_subjects"), "id"], k + 1
    )
    top_per_subset = top_per_subset.selectExpr(
        "subset", *(f"{c} AS {c}2" for c in ("id", "size", "n_subjects"))
    )
    jaccard_expr = "subset_size / (size + size2 - subset_size) AS jaccard"
    candidates = lookup_join(subsets, top_per_subset, ["subset"]).filter("id != id2")
    return candidates.selectExpr("id AS id1", "id2", "n_subjects2", jaccard_expr)


def _candidate_postings(sets: Sets, k: int) -> DataFrame:
    """Return the postings that can yield a top-k neighbour.

    Given a pair's first shared item, the score depends only on the suffix starting at that item and
    on the size. Among profiles with the same suffix and size, only the tie-break winners qualify.
    """
    suffix_expr = "slice(items2, size2 - rest2 + 1, rest2)"
    tie_group_key = digest(
        "size2", "item", suffix_expr, "IF(items2 IS NULL, id2, NULL)"
    )
    postings = sets.postings(2).withColumn("rivals", tie_group_key)
    top_postings = get_top_n_per_group(
        postings, ["rivals"], [F.desc("n_subjects2"), "id2"], k + 1
    )
    return top_postings.drop("rivals", "rank_no")


def _long_profile_pairs(sets: Sets, initial_top_k: DataFrame, k: int) -> DataFrame:
    """Return pairs involving a long profile that score at least as high as the current k-th best."""
    thresholds = initial_top_k.filter(f"rank_no = {k}").selectExpr(
        "id1 AS id", "jaccard AS bar"
    )
    with_thresholds = replace(
        sets, rows=sets.rows.join(thresholds, "id", "left").fillna({"bar": 0.0})
    )
    probes = with_thresholds.postings(1).filter("rest1 / size1 >= bar1")
    candidates = stage(_candidate_postings(sets, k))
    is_long1, is_long2 = (
        F.expr(f"size{side} > {_MAX_SHORT_PROFILE_SIZE}") for side in (1, 2)
    )
    candidate_filter = F.expr("id1 != id2") & (jaccard_upper_bound() >= F.col("bar1"))
    join_inputs = [
        (probes.filter(is_long1), candidates),
        (probes.filter(~is_long1), candidates.filter(is_long2)),
    ]
    pairs = union_all(
        sets.overlapping_pairs(*inputs, candidate_filter) for inputs in join_inputs
    )
    return pairs.filter("jaccard >= bar1").select(*_PAIR_COLUMNS, "jaccard")
