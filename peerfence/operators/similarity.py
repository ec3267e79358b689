"""Explicit enumeration of neighbouring profile pairs.

Use these functions when the pairs themselves are needed. Cohorts are computed by `neighbourhoods`,
which does not need to materialize the pairs.
"""

from pyspark.sql import DataFrame

from peerfence.operators.joins import tiled_join
from peerfence.operators.methods import SimilarityMethod
from peerfence.operators.set_joins import (
    Sets,
    sort_items_by_frequency,
    find_similar_pairs,
)

_SIDE_COLUMNS = ("id", "profile_key", "n_subjects", "marks")


def profile_sets(profiles: DataFrame, method: SimilarityMethod | None = None) -> Sets:
    """Prepare distinct profiles for set joins, retaining `profile_key` and `n_subjects`.

    Items are the raw tokens by default. If `method` is given, its encoding is used instead and its
    match keys are added as `marks`.
    """
    profile_tokens = profiles.selectExpr(
        "profile_id AS id", "profile_key", "n_subjects", "tokens"
    )
    if method is None:
        return sort_items_by_frequency(
            profile_tokens.withColumnRenamed("tokens", "items")
        )
    return sort_items_by_frequency(
        method.encode(profile_tokens).withColumn("marks", method.marks())
    )


def _build_pair_struct(left_suffix: str, right_suffix: str) -> str:
    """Build a SQL struct with `left_suffix` columns as side 1 and `right_suffix` as side 2."""
    sides = ((left_suffix, 1), (right_suffix, 2))
    fields = (
        f"{name}{suffix} AS {name}{side}"
        for suffix, side in sides
        for name in _SIDE_COLUMNS
    )
    return f"struct({', '.join(fields)})"


def find_jaccard_neighbours(
    sets: Sets, method: SimilarityMethod, longer_than: int = 0
) -> DataFrame:
    """Return the ordered pairs, including self-pairs, that qualify as neighbours by `jaccard`.

    Excludes pairs that qualify through a shared match key alone, and pairs in which neither set
    has more than `longer_than` items.
    """
    non_self_pairs = find_similar_pairs(sets, method, longer_than).selectExpr(
        f"inline(array({_build_pair_struct('1', '2')}, {_build_pair_struct('2', '1')}))",
        "jaccard",
    )
    self_pairs = sets.rows.filter(f"size > {longer_than}").selectExpr(
        f"inline(array({_build_pair_struct('', '')}))", f"{Sets.OWN_JACCARD} AS jaccard"
    )
    self_pairs = self_pairs.filter(method.accepts(self_pairs["jaccard"]))
    return non_self_pairs.union(self_pairs).filter(
        method.shares_mark() != method.mark_suffices
    )


def _find_match_key_neighbours(sets: Sets) -> DataFrame:
    """Return the ordered pairs, including self-pairs, that share their single match key."""
    keyed_sets = sets.rows.filter("marks[0] IS NOT NULL")
    left, right = (
        keyed_sets.selectExpr("marks[0] AS mark", *sets.side(n)) for n in (1, 2)
    )
    return sets.with_overlap(tiled_join(left, right, "mark", rows_per_key=sets.count))


def find_neighbour_pairs(profiles: DataFrame, method: SimilarityMethod) -> DataFrame:
    """Find all ordered pairs of neighbouring profiles, including self-pairs.

    Returns `(id1, id2, n_subjects1, n_subjects2, jaccard, similarity)`, where `similarity` is 1 for
    equal hypernyms under the exact method and otherwise equals `jaccard`.
    """
    sets = profile_sets(profiles, method)
    columns = ["id1", "id2", "n_subjects1", "n_subjects2", "jaccard"]
    pairs = find_jaccard_neighbours(sets, method).selectExpr(
        *columns, "jaccard AS similarity"
    )
    if method.mark_suffices:
        return pairs.union(
            _find_match_key_neighbours(sets).selectExpr(*columns, "1D AS similarity")
        )
    return pairs
