"""Jaccard similarity joins and containment joins between sets.

A table of sets has a unique `id` and an `items` array without duplicates; other columns are passed
through. A pair has the columns of both sets, suffixed with 1 and 2.

The similarity join uses prefix and position filtering (Bayardo et al., WWW 2007; Xiao et al.,
WWW 2008). Under a global item order, similar sets must have overlapping prefixes, so only those
sets are compared. Sorting rare items first keeps generic types out of the join key.

A candidate pair is normally verified using its two inlined arrays. That would be quadratic for an
oversized set, such as the pooled tokens of a very common local name, so its items are exploded and
joined instead.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import evaluate_once
from peerfence.operators.joins import (
    count_rows_per_key,
    lookup_join,
    spread,
    tiled_join,
)
from peerfence.staging import stage, stage_measured, task_rows

# Rank only this many items by frequency to bound the broadcast size. Unranked items sort first, in
# their natural order. Any consistent global order yields the same pairs.
_MAX_RANKED_ITEMS = 100_000
_MAX_INLINE_ITEMS = 64

_BOTH_INLINE_EXPR = "items1 IS NOT NULL AND items2 IS NOT NULL"
_INTERSECTION_EXPR = "array_intersect(items1, items2)"


class JaccardThreshold(ABC):
    """A threshold predicate on Jaccard similarity."""

    threshold: float

    @abstractmethod
    def accepts(self, jaccard: float | Column) -> bool | Column:
        """Evaluate the predicate on a scalar or a column, using the same arithmetic for both."""


@dataclass(frozen=True)
class SimilarityAbove:
    """Jaccard similarity strictly above `threshold`."""

    threshold: float

    def __post_init__(self) -> None:
        if not 0 <= self.threshold < 1:
            raise ValueError(
                f"a similarity threshold must be in [0, 1), got {self.threshold}"
            )

    def accepts(self, jaccard: float | Column) -> bool | Column:
        return jaccard > self.threshold


@dataclass(frozen=True)
class DistanceBelow:
    """Jaccard distance (1 - similarity) strictly below `threshold`, in double precision."""

    threshold: float

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"a distance threshold must be in (0, 1], got {self.threshold}"
            )

    def accepts(self, jaccard: float | Column) -> bool | Column:
        return 1 - jaccard < self.threshold


@dataclass(frozen=True)
class Sets:
    """A staged table of `count` sets, each with a `size` of at most `largest`.

    `size` may exceed the length of `items`, in which case the unlisted items never match.
    """

    rows: DataFrame
    count: int
    largest: int

    OWN_JACCARD = "size(items) / (2 * size - size(items))"

    @classmethod
    def of(cls, sets: DataFrame) -> "Sets":
        """Stage a table of sets and record its row count and maximum set size."""
        with_size = (
            sets
            if "size" in sets.columns
            else sets.selectExpr("*", "size(items) AS size")
        )
        rows, metrics = stage_measured(
            with_size, "struct(count(*), coalesce(max(size), 0))"
        )
        return cls(rows, *metrics)

    @property
    def carried_items(self) -> int:
        """The maximum set size for which items are inlined in postings and pairs."""
        return min(_MAX_INLINE_ITEMS, task_rows(self.rows.sparkSession))

    def side(self, number: int) -> list[str]:
        """Build select expressions for side 1 or 2 of a pair. Oversized sets get null items."""
        column_exprs = {name: name for name in self.rows.columns}
        column_exprs["items"] = f"IF(size <= {self.carried_items}, items, NULL)"
        return [f"{expr} AS {name}{number}" for name, expr in column_exprs.items()]

    def postings(self, number: int) -> DataFrame:
        """Return one row per set and `item`, as side 1 or 2 of a join.

        `rest` is the length of the suffix starting at this item, which bounds the overlap with any
        set that shares no earlier item.
        """
        exploded = self.rows.selectExpr(*self.side(number), "items").selectExpr(
            "* EXCEPT (items)",
            "size(items) AS n_items",
            "posexplode(items) AS (position, item)",
        )
        suffix_length_expr = f"n_items - position AS rest{number}"
        return exploded.selectExpr("* EXCEPT (n_items, position)", suffix_length_expr)

    def with_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add `shared` and `jaccard` to distinct pairs that have the columns of both sides."""
        inline_pairs = pairs.filter(_BOTH_INLINE_EXPR).selectExpr(
            "*", f"size({_INTERSECTION_EXPR}) AS shared"
        )
        return self._with_bulky_pairs(inline_pairs, pairs)

    def overlapping_pairs(
        self, left: DataFrame, right: DataFrame, candidate_filter: Column
    ) -> DataFrame:
        """Join postings into distinct pairs whose first shared item passes `candidate_filter`."""
        matches = tiled_join(left, right, "item", rows_per_key=self.count).filter(
            candidate_filter
        )
        overlap_size = evaluate_once(F.expr("IF(common[0] = item, size(common), 0)"))
        inline_pairs = matches.selectExpr(
            "*", f"{_INTERSECTION_EXPR} AS common"
        ).withColumn("shared", overlap_size)
        match_cols = ["item", "rest1", "rest2", "common"]
        return self._with_bulky_pairs(
            inline_pairs.filter("shared > 0").drop(*match_cols),
            matches.drop(*match_cols),
        )

    def _with_bulky_pairs(
        self, counted_pairs: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Append the `pairs` that have an oversized set to `counted_pairs`, then add `jaccard`."""
        if self.largest > self.carried_items:
            oversized_pairs = stage(
                pairs.filter(f"NOT ({_BOTH_INLINE_EXPR})").distinct()
            )
            overlaps = lookup_join(
                oversized_pairs,
                self._look_up_items(oversized_pairs),
                ["id1", "id2"],
                "left",
            )
            counted_pairs = counted_pairs.unionByName(overlaps.fillna({"shared": 0}))
        return counted_pairs.selectExpr(
            "*", "shared / (size1 + size2 - shared) AS jaccard"
        )

    def _look_up_items(self, pairs: DataFrame) -> DataFrame:
        """Compute `(id1, id2, shared)` by looking up the smaller set's items in the larger set."""
        items = self.rows.selectExpr("id", "explode(items)", "true").hint("merge")
        by_size = pairs.selectExpr(
            "id1",
            "id2",
            "IF(size1 < size2, id1, id2) AS smaller",
            "IF(size1 < size2, id2, id1) AS larger",
        )
        probe_items = lookup_join(
            by_size.distinct(), items.toDF("smaller", "item", "is_own"), ["smaller"]
        )
        return (
            lookup_join(
                probe_items,
                items.toDF("larger", "item", "is_shared"),
                ["larger", "item"],
                "left",
            )
            .groupBy("id1", "id2")
            .agg(F.expr("int(count(is_shared)) AS shared"))
        )


def sort_items_by_frequency(sets: DataFrame, frequent_above: int | None = None) -> Sets:
    """Stage sets for joining, with items sorted by ascending frequency. Empty sets are dropped.

    If `frequent_above` is set, `n_frequent` counts the trailing items whose frequency exceeds it.
    """
    agg_exprs = ["sort_array(collect_list(struct(frequency, item))).item AS items"]
    if frequent_above is not None:
        agg_exprs.append(f"int(count_if(frequency > {frequent_above})) AS n_frequent")
    passthrough_cols = sets.drop("items").columns
    items = sets.selectExpr(*passthrough_cols, "explode(items) AS item")
    frequent_items = (
        items.groupBy("item")
        .agg(F.expr("count(*) AS frequency"))
        .orderBy(F.desc("frequency"), "item")
        .limit(_MAX_RANKED_ITEMS)
    )
    return Sets.of(
        items.join(F.broadcast(frequent_items), "item", "left")
        .groupBy(*passthrough_cols)
        .agg(*map(F.expr, agg_exprs))
    )


def jaccard_upper_bound() -> Column:
    """Return a pair's maximum similarity, assuming the matched item is its first shared item."""
    return F.expr("least(rest1, rest2) / (size1 + size2 - least(rest1, rest2))")


def _build_prefix_postings(
    sets: Sets, threshold: JaccardThreshold, longer_than: int, only_rare: bool
) -> tuple[DataFrame, ...]:
    """Build the prefix-filtered postings for the larger and smaller sides of a similarity join."""
    larger = sets.postings(1).filter(f"size1 > {longer_than}")
    smaller = sets.postings(2)
    if only_rare:
        larger = larger.filter("rest1 > n_frequent1")
        smaller = smaller.filter("rest2 > n_frequent2")
    min_union_size = f"greatest(size2, {longer_than + 1}) + size2 - rest2"
    return (
        larger.filter(threshold.accepts(F.expr("rest1 / size1"))),
        smaller.filter(threshold.accepts(F.expr(f"rest2 / ({min_union_size})"))),
    )


def count_candidate_pairs(
    sets: Sets, threshold: JaccardThreshold, only_rare: bool = False
) -> float:
    """Count the candidate pairs that `find_similar_pairs` would evaluate."""
    key_counts = count_rows_per_key(
        *_build_prefix_postings(sets, threshold, 0, only_rare), "item"
    )
    return key_counts.selectExpr("coalesce(sum(double(n_left) * n_right), 0)").first()[
        0
    ]


def find_similar_pairs(
    sets: Sets,
    threshold: JaccardThreshold,
    longer_than: int = 0,
    only_rare: bool = False,
) -> DataFrame:
    """Return each pair of different sets passing `threshold` once, with `shared` and `jaccard`.

    `sets` must come from `sort_items_by_frequency`. The first set of a pair is at least as large as
    the second and has more than `longer_than` items. With `only_rare`, pairs that overlap only in
    their last `n_frequent` items are excluded.
    """
    larger_first = F.expr("size1 > size2 OR (size1 = size2 AND id1 < id2)")
    candidate_filter = larger_first & threshold.accepts(jaccard_upper_bound())
    pairs = sets.overlapping_pairs(
        *_build_prefix_postings(sets, threshold, longer_than, only_rare),
        candidate_filter,
    )
    return pairs.filter(threshold.accepts(F.col("jaccard")))


def find_containment_pairs(sets: Sets) -> DataFrame:
    """Return every pair whose first set is a proper subset of the second.

    `sets` must come from `sort_items_by_frequency`: each set is compared only with the sets that
    contain its rarest item.
    """
    subset_postings = sets.postings(1).filter("rest1 = size1")
    candidate_filter = F.expr("size1 < size2 AND size1 <= rest2")
    return sets.overlapping_pairs(
        subset_postings, sets.postings(2), candidate_filter
    ).filter("shared = size1")


def explode_subsets(sets: DataFrame, longest: int, subset_filter: Column) -> DataFrame:
    """Return one row per set and non-empty `subset` of its first `longest` items.

    `subset_filter` selects the subsets and may reference `subset_size` and the set's own columns.
    """
    return (
        spread(sets.withColumn("items", F.slice("items", 1, longest)), "id")
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(items)) - 1)) AS mask")
        .selectExpr("*", "bit_count(mask) AS subset_size")
        .filter(subset_filter)
        .selectExpr("*", "filter(items, (item, i) -> bit_get(mask, i) = 1) AS subset")
        .drop("mask", "items")
    )
