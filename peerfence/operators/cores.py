"""Group sets that differ only in rare items, so that each group is compared once whatever its size.

A set's frequent items are its *core*. Unless two sets share a rare item, their similarity depends
only on their cores and sizes. Sets with the same core, size and marks therefore form an equivalence
*class*, and classes are compared instead of sets. The few pairs that do share a rare item are found
by an equi-join and corrected individually. Classes are also sets, so can be merged recursively.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import digest
from peerfence.operators.joins import get_tile_size
from peerfence.operators.methods import SimilarityMethod
from peerfence.operators.set_joins import (
    Sets,
    count_candidate_pairs,
    sort_items_by_frequency,
    find_similar_pairs,
)

# Initial maximum number of sets a rare item may appear in, and the multiplier for each retry.
_FIRST_RARITY, _RARITY_STEP = 16, 8


def _core(side: int | str = "") -> Column:
    items = f"items{side}"
    length = f"n_frequent{side}"
    return F.expr(f"slice({items}, size({items}) - {length} + 1, {length})")


@dataclass(frozen=True)
class Cores:
    """The input `sets` with `n_frequent`, `class_key` and `class_marks`, and their `classes`."""

    sets: Sets
    classes: Sets

    def corrections(self, methods: Sequence[SimilarityMethod]) -> DataFrame:
        """Return the ordered pairs that class-level comparison gets wrong.

        Rows follow the `Neighbourhoods.listed` schema. `weight` is 1 for neighbours that the
        classes miss, and -1 for those that are double-counted.
        """

        def match_flags() -> Column:
            mark_condition = methods[0].shares_mark() != methods[0].mark_suffices
            matches = (
                method.accepts(F.col("jaccard")) & mark_condition for method in methods
            )
            return F.array(*matches).cast("array<long>")

        self_pairs = self.sets.rows.filter("n_frequent < size(items)").selectExpr(
            *self.sets.side(1), *self.sets.side(2), f"{Sets.OWN_JACCARD} AS jaccard"
        )
        pairs = (
            find_similar_pairs(self.sets, methods[0], only_rare=True)
            .drop("shared")
            .unionByName(self_pairs)
        )
        pairs = pairs.withColumn("actual", match_flags()).drop("jaccard")
        for side in (1, 2):
            pairs = pairs.withColumns(
                {
                    f"items{side}": _core(side),
                    f"marks{side}": F.col(f"class_marks{side}"),
                }
            )
        cores = replace(self.sets, rows=self.sets.rows.withColumn("items", _core()))
        deltas = F.arrays_zip(
            F.lit([float(method.threshold) for method in methods]).alias("threshold"),
            F.zip_with(
                "actual", match_flags(), lambda actual, approx: actual - approx
            ).alias("weight"),
        )
        return (
            cores.with_overlap(pairs)
            .select("*", F.inline(deltas))
            .filter("weight != 0")
            .selectExpr(
                "threshold",
                "weight",
                """stack(2, true, profile_key1, profile_key2, n_subjects2,
                            id1 != id2, profile_key2, profile_key1, n_subjects1)
                   AS (counts, profile_key, neighbour_key, neighbour_subjects)""",
            )
            .filter("counts")
            .drop("counts")
        )


def _classify_sets(sets: Sets, method: SimilarityMethod) -> Cores:
    """Group sets into equivalence classes by core, size and marks.

    Marks derived from a rare item are dropped, as only sets that share that item can share them.
    """
    core_marks = F.zip_with(
        "marks", method.marks(), lambda full, core: F.when(full == core, full)
    )
    # Include the set count to avoid key collisions with classes from later merge rounds.
    key = digest(
        f"{sets.count}L",
        "items",
        "size",
        "transform(class_marks, mark -> mark IS NULL)",
    )
    keyed = (
        sets.rows.withColumns(
            {"all_items": F.col("items"), "items": F.sort_array(_core())}
        )
        .withColumn("class_marks", core_marks)
        .withColumn("class_key", key)
    )
    classes = (
        keyed.groupBy("class_key", "class_marks", "size", "items")
        .agg(F.expr("sum(n_subjects)"), F.hex("class_key"))
        .toDF("profile_key", "marks", "size", "items", "n_subjects", "id")
    )
    keyed = keyed.withColumn("items", F.col("all_items")).drop("all_items")
    return Cores(replace(sets, rows=keyed), sort_items_by_frequency(classes))


def find_cores(
    sets: Sets, method: SimilarityMethod, max_pairs: float, max_rare_pairs: float
) -> Cores | None:
    """Find classes that leave at most `max_pairs` candidate pairs, or return None.

    At most `max_rare_pairs` of those pairs may come from a shared rare item.
    """
    frequency_cutoff = min(_FIRST_RARITY, get_tile_size(sets.rows.sparkSession))
    while frequency_cutoff < sets.count:
        sorted_sets = sort_items_by_frequency(
            sets.rows, frequent_above=frequency_cutoff
        )
        n_rare_pairs = count_candidate_pairs(sorted_sets, method, only_rare=True)
        if n_rare_pairs > min(max_rare_pairs, max_pairs):
            break
        cores = _classify_sets(sorted_sets, method)
        has_merges = cores.classes.count < sets.count
        if (
            has_merges
            and n_rare_pairs + count_candidate_pairs(cores.classes, method) <= max_pairs
        ):
            return cores
        frequency_cutoff *= _RARITY_STEP
    return None
