"""Compute the closed neighbourhood of every profile without enumerating all neighbour pairs.

Knowledge graphs have huge groups of mutually similar profiles: all those with the same hypernym, or
with five types in common and a hypernym that varies. The pair count is quadratic in the group size.
A neighbourhood is therefore represented as a short weighted sum of *bundles* (sets of profiles),
and additive statistics are computed once per bundle. There are four kinds of bundle:

* A single profile, for an explicit neighbour returned by the similarity join.
* All profiles with the same hypernyms, when that alone makes them neighbours.
* An equivalence class of profiles of any size that differ only in rare items (see `cores`).
* All profiles of one size that contain a given subset of items. A profile's subsets, weighted by
  inclusion-exclusion, count each profile with a large enough overlap exactly once. The cost per
  profile depends only on its size, so this is used for short profiles when classes do not help.

For example, suppose profiles of size four are neighbours if they share three items. The neighbours
of `abcd` are then `[abc] + [abd] + [acd] + [bcd] - 3 [abcd]`, where `[abc]` is the bundle of all
profiles of size four that contain `abc`. `abcx` is in one of these, and `abcd` counts 4 - 3 times.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, product
from math import comb, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import digest
from peerfence.operators.cores import find_cores
from peerfence.operators.joins import (
    lookup_join,
    may_need_tiling,
    get_tile_size,
    union_all,
)
from peerfence.operators.methods import SimilarityMethod
from peerfence.operators.set_joins import Sets, count_candidate_pairs, explode_subsets
from peerfence.operators.similarity import find_jaccard_neighbours, profile_sets

# A profile is short if it belongs to at most this many subset bundles.
_BUNDLES_PER_PROFILE = 2500
_MAX_SHORT_PROFILE_SIZE = 12
# Hash seeds for the two 64-bit halves of a fingerprint.
_HALVES = {"high": 1, "low": 2}


@dataclass(frozen=True)
class ProfileBundles:
    """Sets of profiles and the weights that combine them into neighbourhoods.

    Attributes:
        members: `(bundle, profile_key, n_subjects)`: the profiles in each bundle.
        summands: `(threshold, profile_key, bundle, weight)`. Every member of the bundle is a
            neighbour of the profile, and each neighbour's weights sum to 1.
    """

    members: DataFrame
    summands: DataFrame

    def summands_with(self, bundle_stats: DataFrame) -> DataFrame:
        """Join the summands to statistics computed per `bundle`."""
        # Avoid a broadcast: Spark's size estimate ignores how many bundles a profile belongs to.
        return lookup_join(self.summands, bundle_stats.hint("merge"), ["bundle"])


@dataclass(frozen=True)
class EquivalenceClasses:
    """Classes of interchangeable profiles and their class-level neighbourhoods.

    Attributes:
        members: `(class_key, profile_key, n_subjects)`.
        neighbourhoods: Class-level neighbourhoods, with the class key stored in `profile_key`.
    """

    members: DataFrame
    neighbourhoods: "Neighbourhoods"

    def _per_profile(self, per_class: DataFrame) -> DataFrame:
        per_class = per_class.withColumnRenamed("profile_key", "class_key").drop(
            "n_subjects"
        )
        return lookup_join(self.members, per_class.hint("merge"), ["class_key"]).drop(
            "class_key"
        )

    def as_bundles(self) -> ProfileBundles:
        """Expand class-level bundles into profile-level bundles."""
        bundles = self.neighbourhoods.as_bundles()
        summands = self._per_profile(bundles.summands).drop("n_subjects")
        return ProfileBundles(self._per_profile(bundles.members), summands)

    def shares(self) -> DataFrame:
        """Return the classes' contributions to each profile's totals, aggregated once per class."""
        bundles = self.neighbourhoods.as_bundles()
        member_stats = _aggregate_member_stats(
            self.members, "class_key"
        ).withColumnRenamed("class_key", "profile_key")
        bundle_stats = _merge_stats(
            lookup_join(bundles.members, member_stats, ["profile_key"]), "bundle"
        )
        per_class = _merge_stats(
            _compute_weighted_contributions(bundles, bundle_stats),
            "threshold",
            "profile_key",
        )
        return self._per_profile(per_class).drop("n_subjects")


@dataclass(frozen=True)
class Neighbourhoods:
    """Closed neighbourhoods, stored as a mix of explicit pairs and bundles.

    Attributes:
        profiles: `(profile_key, profile_id, n_subjects)`.
        listed: Explicit pairs: `(threshold, profile_key, neighbour_key, neighbour_subjects, weight)`.
        bundled: Additional neighbours, stored as bundles.
        classes: All remaining neighbours, if profiles were merged into equivalence classes.
    """

    profiles: DataFrame
    listed: DataFrame
    bundled: Sequence[ProfileBundles]
    classes: EquivalenceClasses | None = None

    def _unlisted(self) -> list[ProfileBundles]:
        return [*self.bundled, *([self.classes.as_bundles()] if self.classes else [])]

    def as_bundles(self) -> ProfileBundles:
        """Return all neighbours as bundles, with a singleton bundle for each explicit neighbour."""
        singletons = ProfileBundles(
            self.profiles.selectExpr(
                "profile_key AS bundle", "profile_key", "n_subjects"
            ),
            self.listed.selectExpr(
                "threshold", "profile_key", "neighbour_key AS bundle", "weight"
            ),
        )
        all_bundles = [singletons, *self._unlisted()]
        return ProfileBundles(
            union_all(b.members for b in all_bundles),
            union_all(b.summands for b in all_bundles),
        )

    def spanning_links(self) -> DataFrame:
        """Return edges `(a, b)` between profile keys that preserve the connected components."""
        edges = [self.listed.selectExpr("profile_key AS a", "neighbour_key AS b")]
        for bundles in self._unlisted():
            representatives = bundles.members.groupBy("bundle").agg(
                F.expr("min(profile_key) AS b")
            )
            summand_edges = bundles.summands_with(representatives)
            referenced_bundles = (
                summand_edges.select("bundle", "b").distinct().hint("merge")
            )
            member_edges = lookup_join(bundles.members, referenced_bundles, ["bundle"])
            edges += [
                df.selectExpr("profile_key AS a", "b")
                for df in (summand_edges, member_edges)
            ]
        return union_all(edges)

    def totals(self) -> DataFrame:
        """Return the neighbourhood size and fingerprint for each profile and threshold.

        `n_profiles` and `n_neighbours` count the neighbourhood's profiles and subjects.
        `fingerprint` is the XOR of the profiles' 128-bit hashes, so equal neighbourhoods share it.
        """
        pair_stats = self.listed.selectExpr(
            "threshold",
            "profile_key",
            "weight AS n_profiles",
            "weight * neighbour_subjects AS n_neighbours",
            *(
                f"xxhash64({seed}, neighbour_key) AS {half}"
                for half, seed in _HALVES.items()
            ),
        )
        contributions = [
            pair_stats,
            *(
                _compute_weighted_contributions(
                    b, _aggregate_member_stats(b.members, "bundle")
                )
                for b in self.bundled
            ),
        ]
        if self.classes:
            contributions.append(self.classes.shares())
        return (
            _merge_stats(union_all(contributions), "threshold", "profile_key")
            .selectExpr("* EXCEPT (high, low)", "struct(high, low) AS fingerprint")
            .join(self.profiles, "profile_key")
        )


def _aggregate_member_stats(members: DataFrame, key: str) -> DataFrame:
    """Aggregate the profile count, subject count and fingerprint for each `key`."""
    return members.groupBy(key).agg(
        F.expr("count(*) AS n_profiles"),
        F.expr("sum(n_subjects) AS n_neighbours"),
        *(
            F.expr(f"bit_xor(xxhash64({seed}, profile_key)) AS {half}")
            for half, seed in _HALVES.items()
        ),
    )


def _merge_stats(stats: DataFrame, *keys: str) -> DataFrame:
    return stats.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_profiles", "n_neighbours")),
        *(F.bit_xor(half).alias(half) for half in _HALVES),
    )


def _compute_weighted_contributions(
    bundles: ProfileBundles, bundle_stats: DataFrame
) -> DataFrame:
    """Compute each summand's contribution to its profile's totals. Even weights cancel under XOR."""
    return bundles.summands_with(bundle_stats).selectExpr(
        "threshold",
        "profile_key",
        "weight * n_profiles AS n_profiles",
        "weight * n_neighbours AS n_neighbours",
        "(weight & 1) * high AS high",
        "(weight & 1) * low AS low",
    )


def find_neighbourhoods(
    profiles: DataFrame,
    method: SimilarityMethod,
    stricter_thresholds: Sequence[float] = (),
) -> Neighbourhoods:
    """Find the neighbourhoods of distinct profiles under `method` and any stricter thresholds."""
    sets = profile_sets(profiles, method)
    methods = [
        method,
        *(replace(method, threshold=threshold) for threshold in stricter_thresholds),
    ]
    neighbourhoods = _find_overlap_neighbourhoods(sets, methods)
    if method.mark_suffices:
        return replace(
            neighbourhoods,
            bundled=[
                _build_match_key_bundles(sets.rows, methods),
                *neighbourhoods.bundled,
            ],
        )
    return neighbourhoods


def _find_overlap_neighbourhoods(
    sets: Sets, methods: Sequence[SimilarityMethod]
) -> Neighbourhoods:
    """Find neighbours not implied by a match key alone, using the first strategy within budget.

    The similarity join has a fixed budget of candidate pairs per set. Each match key multiplies the
    number of subset bundles, so with more keys the join remains cheaper up to a higher pair count.
    """
    method, spark = methods[0], sets.rows.sparkSession
    profiles = sets.rows.selectExpr("profile_key", "id AS profile_id", "n_subjects")
    pair_budget = get_tile_size(spark) * method.n_marks * sets.count
    n_pairs = (
        count_candidate_pairs(sets, method) if may_need_tiling(spark, sets.count) else 0
    )
    max_short_size = 0
    if n_pairs > pair_budget:
        max_short_size = _get_max_short_profile_size(method)
        rare_pair_budget = pair_budget if sets.largest <= max_short_size else inf
        if cores := find_cores(sets, method, n_pairs / 2, rare_pair_budget):
            members = cores.sets.rows.select("class_key", "profile_key", "n_subjects")
            classes = EquivalenceClasses(
                members, _find_overlap_neighbourhoods(cores.classes, methods)
            )
            return Neighbourhoods(profiles, cores.corrections(methods), [], classes)

    explicit_pairs = (
        find_jaccard_neighbours(sets, method, longer_than=max_short_size)
        .withColumn("threshold", _explode_passed_thresholds(methods, F.col("jaccard")))
        .filter("threshold IS NOT NULL")
        .selectExpr(
            "threshold",
            "profile_key1 AS profile_key",
            "profile_key2 AS neighbour_key",
            "n_subjects2 AS neighbour_subjects",
            "1L AS weight",
        )
    )
    return Neighbourhoods(
        profiles,
        explicit_pairs,
        (
            [_build_subset_bundles(sets.rows, methods, max_short_size)]
            if max_short_size
            else []
        ),
    )


def _explode_passed_thresholds(
    methods: Sequence[SimilarityMethod], jaccard: Column
) -> Column:
    """Emit one row per method, holding its threshold if `jaccard` passes it and null otherwise."""
    passed_thresholds = (
        F.when(method.accepts(jaccard), float(method.threshold)) for method in methods
    )
    return F.explode(F.array(*passed_thresholds))


def _build_match_key_bundles(
    sets: DataFrame, methods: Sequence[SimilarityMethod]
) -> ProfileBundles:
    members = sets.filter("marks[0] IS NOT NULL").select(
        digest("marks").alias("bundle"), "profile_key", "n_subjects"
    )
    per_threshold = members.withColumn(
        "threshold", _explode_passed_thresholds(methods, F.lit(1.0))
    )
    return ProfileBundles(
        members,
        per_threshold.selectExpr("threshold", "profile_key", "bundle", "1L AS weight"),
    )


def _generate_match_key_conditions(
    method: SimilarityMethod,
) -> Iterator[tuple[int, tuple[str, ...]]]:
    """Yield the inclusion-exclusion terms `(sign, match_keys)` of the method's match key condition.

    The condition is "shares a match key" when one is required, and "shares no match key" when one
    is sufficient, because those neighbours are already counted by the match key's own bundle.
    """
    match_keys = [f"marks[{position}]" for position in range(method.n_marks)]
    for size in range(0 if method.mark_suffices else 1, len(match_keys) + 1):
        sign = (-1) ** (size if method.mark_suffices else size + 1)
        yield from ((sign, key_subset) for key_subset in combinations(match_keys, size))


def _get_max_short_profile_size(method: SimilarityMethod) -> int:
    def count_bundles(size: int) -> int:
        n_subsets = sum(
            comb(size, k) for k in range(1, size + 1) if method.accepts(k / size)
        )
        return n_subsets * 2**method.n_marks

    sizes = range(_MAX_SHORT_PROFILE_SIZE + 1)
    return max(size for size in sizes if count_bundles(size) <= _BUNDLES_PER_PROFILE)


def _generate_subset_weights(
    method: SimilarityMethod, max_short_size: int
) -> Iterator[dict[str, float]]:
    """Yield the inclusion-exclusion weight for each subset size and pair of short profile sizes.

    If two sets need an overlap of at least `a` to be neighbours, the weights
    `(-1)^(k-a) * C(k-1, a-1)` of their common subsets of size `k >= a` sum to 1 for any such overlap.
    """
    for size, other_size in product(range(1, max_short_size + 1), repeat=2):
        valid_overlaps = [
            k
            for k in range(1, min(size, other_size) + 1)
            if method.accepts(k / (size + other_size - k))
        ]
        for k in valid_overlaps:
            yield {
                "threshold": float(method.threshold),
                "size": size,
                "other_size": other_size,
                "subset_size": k,
                "weight": (-1) ** (k - valid_overlaps[0])
                * comb(k - 1, valid_overlaps[0] - 1),
            }


def _build_subset_bundles(
    sets: DataFrame, methods: Sequence[SimilarityMethod], max_short_size: int
) -> ProfileBundles:
    """Bundle short profiles by size and `family`, a hash of an item subset and selected match keys."""
    signed_families = []
    for index, (sign, match_keys) in enumerate(
        _generate_match_key_conditions(methods[0])
    ):
        has_match_keys = F.expr(
            " AND ".join(f"{key} IS NOT NULL" for key in match_keys) or "true"
        )
        family_key = F.when(has_match_keys, digest(str(index), *match_keys, "subset"))
        signed_families.append(
            F.struct(F.lit(sign).alias("sign"), family_key.alias("family"))
        )

    meets_threshold = methods[0].accepts(F.expr("subset_size / size"))
    families = (
        explode_subsets(
            sets.filter(f"size <= {max_short_size}"), max_short_size, meets_threshold
        )
        .select("*", F.inline(F.array(*signed_families)))
        .filter("family IS NOT NULL")
    )
    # Small enough to broadcast: at most a few hundred rows per threshold.
    weights = sets.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [
                row
                for method in methods
                for row in _generate_subset_weights(method, max_short_size)
            ]
        )
    )
    members = families.selectExpr(
        "family || binary(string(size)) AS bundle", "profile_key", "n_subjects"
    )
    summands = families.join(F.broadcast(weights), ["size", "subset_size"]).selectExpr(
        "threshold",
        "profile_key",
        "family || binary(string(other_size)) AS bundle",
        "sign * weight AS weight",
    )
    return ProfileBundles(members, summands)
