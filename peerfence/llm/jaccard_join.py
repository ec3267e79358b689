"""Exact Jaccard similarity self-join of documents on their word shingles.

Candidate pairs must share a prefix token under several global orderings before they are verified
(see `prefix_filters`). The first ordering, rarest shingle first, also generates the candidates:

1. Compute the document frequency of each shingle. Common passages then sort last, and documents
   whose prefix contains only unique shingles are pruned. Documents with identical shingle sets are
   deduplicated into one *node*.
2. Assign each node a *pivot*: the node with the highest `typicality` (mean log document frequency)
   among those it shares a prefix token with. Nodes with the same pivot and the same category
   (sparse, dense or linked to the pivot) form a *group*.
3. Compare groups that share a prefix token in tiles of bounded size. Candidate pairs exist only
   inside a tile's task and are never materialised as rows.

When computing connected components, each node is first compared with its pivot. Nodes linked to
the same pivot need no pairwise comparison, so a large group of near-duplicates takes linear time.
Shingles are identified by 64-bit hashes and shingle sets by 128-bit hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.llm.columns import row_hash, unused_column_name
from peerfence.llm.gram_counts import Block, Corpus, ngram_keys, lean_scratch
from peerfence.llm.prefix_filters import PrefixFilters
from peerfence.llm.words import (
    binary_runs,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    mix64,
)
from peerfence.operators.graphs import connected_components
from peerfence.operators.joins import lookup_join, spread, tiled_join
from peerfence.staging import (
    save_table,
    stage,
    stage_measured,
    staging_scope,
    task_rows,
    temporary_folder,
    new_scratch_path,
)

BROADCAST_BYTES = 32 * 2**20

# Node categories. Two sparse nodes have too many unique shingles to link with each other.
_SPARSE, _DENSE, _LINKED_TO_PIVOT = range(3)
_NODES_PER_CELL = 256
_NODE_COLUMNS = ["node", "n_shingles", "largest_partner"]


def _shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, and each document's set as indices and offsets."""
    lengths = np.diff(block.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    keys = ngram_keys(block.words, block.offsets, width)[
        concat_ranges(block.offsets[1:] - counts, counts)
    ]
    keys, index = np.unique(keys, return_inverse=True)
    pairs = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | index)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (
        keys,
        pairs & (2**32 - 1),
        np.searchsorted(pairs, np.arange(len(counts) + 1) << 32),
    )


def _document_frequencies(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, index, _ = _shingles(width, block)
    return keys, np.bincount(index)


def _ordered_sets(
    width: int, filters: PrefixFilters, block: Block, totals: np.ndarray
) -> dict:
    """Summarise each shingle set. Only linkable sets store their shared shingles, rarest first."""
    keys, index, offsets = _shingles(width, block)
    keys, frequency, sizes = keys[index], totals[index], np.diff(offsets)
    n_shared = run_sums(frequency > 1, offsets)
    n_prefix = filters.prefix_lengths(sizes, n_shared)
    doc_index = np.repeat(np.arange(len(sizes)), sizes)
    shared_mask = (frequency > 1) & (n_prefix > 0)[doc_index]
    shared = keys[shared_mask][
        np.lexsort((frequency[shared_mask], doc_index[shared_mask]))
    ]
    shared_offsets = lengths_to_offsets(n_shared * (n_prefix > 0))
    prefixes = shared[concat_ranges(shared_offsets[:-1], n_prefix)].view(np.int64)
    digests = np.column_stack(
        [run_sums(mix64(hashes), offsets) for hashes in (keys, ~keys)]
    )
    return {
        "n_shingles": sizes,
        "digest": binary_runs(digests.ravel(), 2 * np.arange(len(offsets))),
        "may_link": n_prefix > 0,
        "largest_partner": filters.largest_partners(sizes, n_shared),
        "typicality": run_sums(np.log(frequency), offsets) / np.maximum(sizes, 1),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(n_prefix).astype(np.int32), prefixes
        ),
        "shared": binary_runs(shared, shared_offsets),
    }


def _token_arrays(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(tokens, np.uint64) for tokens in column.to_pylist()]


def _linked_to_pivot(filters: PrefixFilters) -> Column:
    """Return whether a node and its pivot pass all filters and the exact similarity check."""

    def verify_pairs(*columns: pa.Array) -> pa.Array:
        sizes = np.column_stack([column.to_numpy() for column in columns[:2]])
        shared = zip(*map(_token_arrays, columns[2:]))
        pair_mask = np.array([[False, True], [False, False]])
        return pa.array(
            [any(filters.links(*pair, pair_mask)) for pair in zip(sizes, shared)]
        )

    return F.arrow_udf(verify_pairs, "boolean")(
        "n_shingles", "pivot_shingles", "shared", "pivot_shared"
    )


def _tile_links(filters: PrefixFilters, spanning: bool, tile: pa.Table) -> pa.Table:
    """Find the links between the two cells of a tile, or within a single-cell tile."""
    nodes, sizes, sides = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "side")
    )
    rank = nodes if pc.all(tile["alone"]).as_py() else sides
    classes = tile["class"].to_numpy() if spanning else None
    links = filters.links(
        sizes, _token_arrays(tile["shared"]), np.less.outer(rank, rank), classes
    )
    a, b, overlap = np.array(list(links), np.int64).reshape(-1, 3).T
    similarity = overlap / (sizes[a] + sizes[b] - overlap)
    return pa.table({"a": nodes[a], "b": nodes[b], "similarity": similarity})


class _StagedJoin:
    """Staged tables for one join. `sets` has one row per document, with a unique `node` id."""

    def __init__(self, sets: DataFrame, filters: PrefixFilters) -> None:
        self.sets, self.filters = sets, filters
        linkable = sets.filter("may_link")
        self.contents = linkable.select("node", "n_shingles", "shared")
        self.nodes = stage(
            linkable.groupBy("digest").agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("least_id"),
                F.count("*").alias("n_docs"),
            )
        )
        postings = linkable.join(self.nodes, "node", "left_semi").select(
            *_NODE_COLUMNS, "typicality", F.explode("prefix").alias("token")
        )
        token_stats, self.most_nodes_per_token = stage_measured(
            postings.groupBy("token")
            .agg(
                F.expr("max(struct(typicality, node)) AS best"),
                F.expr("count(*) AS n_nodes"),
            )
            .filter("n_nodes > 1"),
            "coalesce(max(n_nodes), 0)",
        )
        # Spark's size estimate ignores exploded rows, so it must not choose a broadcast join here.
        self.postings = stage(
            lookup_join(postings.hint("merge"), token_stats, ["token"])
        )

    def _members(self, spanning: bool) -> DataFrame:
        """Assign a `group` and an initial `class` to each node that shares a prefix token."""
        members = self.postings.groupBy(*_NODE_COLUMNS).agg(
            F.expr("max(best).node AS pivot")
        )
        is_linked = F.lit(False)
        if spanning:
            pivots = self.contents.toDF("pivot", "pivot_shingles", "pivot_shared")
            members = members.join(self.contents.drop("n_shingles"), "node")
            members = lookup_join(members, pivots, ["pivot"])
            is_linked = _linked_to_pivot(self.filters)
        unlinked_category = f"IF(largest_partner < n_shingles, {_SPARSE}, {_DENSE})"
        return stage(
            members.withColumn("linked", is_linked).selectExpr(
                *_NODE_COLUMNS,
                f"3 * pivot + IF(linked, {_LINKED_TO_PIVOT}, {unlinked_category}) AS group",
                "IF(linked, pivot, node) AS class",
            )
        )

    def _tiles(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Return one or two `(group, cell)` rows for each `tile` that may contain a new link."""
        group_postings = lookup_join(
            lookup_join(self.postings, members.select("node", "group"), ["node"])
            .select("token", "group")
            .distinct(),
            groups,
            ["group"],
        )
        group_postings = stage(
            group_postings.select(
                "token", "group", "n_cells", "smallest", "largest_partner"
            )
        )
        other_postings = group_postings.toDF(
            "token", "other", "other_cells", "other_smallest", "other_partner"
        )
        inter_group = (
            tiled_join(
                group_postings, other_postings, "token", self.most_nodes_per_token
            )
            .filter(
                f"group < other AND (group % 3 != {_SPARSE} OR other % 3 != {_SPARSE})"
            )
            .filter("smallest <= other_partner AND other_smallest <= largest_partner")
        )
        intra_group = groups.filter(f"n_nodes > 1 AND group % 3 = {_DENSE}")
        return (
            inter_group.select("group", "n_cells", "other", "other_cells")
            .distinct()
            .union(intra_group.select("group", "n_cells", "group", "n_cells"))
            .withColumn("cell", F.expr("explode(sequence(0, n_cells - 1))"))
            .transform(spread, "group", "other", "cell")
            .selectExpr(
                "*",
                "explode(sequence(IF(group = other, cell, 0), other_cells - 1)) AS to",
            )
            .selectExpr(
                "concat_ws(' ', group, cell, other, to) AS tile",
                "group = other AND cell = to AS alone",
                "stack(2, 0, group, cell, 1, other, to) AS (side, group, cell)",
            )
            .filter("side = 0 OR NOT alone")
        )

    def links(self, spanning: bool) -> DataFrame:
        """Return all links `(a, b, similarity)`, or if `spanning`, a spanning subset `(a, b)`."""
        members = self._members(spanning)
        shingles_per_cell = task_rows(members.sparkSession)
        cell_fraction = (
            f"greatest(n_shingles / {shingles_per_cell}, 1 / {_NODES_PER_CELL})"
        )
        groups = stage(
            members.groupBy("group").agg(
                F.expr("count(*) AS n_nodes"),
                F.expr(f"least(count(*), ceil(sum({cell_fraction}))) AS n_cells"),
                F.expr("min(n_shingles) AS smallest"),
                F.expr("max(largest_partner) AS largest_partner"),
            )
        )
        cell_assignments = lookup_join(members, groups, ["group"]).selectExpr(
            "node", "class", "group", "pmod(xxhash64(node), n_cells) AS cell"
        )
        tile_nodes = lookup_join(
            self._tiles(members, groups), cell_assignments, ["group", "cell"]
        )
        filters = self.filters

        def find_links(tile: pa.Table) -> pa.Table:
            return _tile_links(filters, spanning, tile)

        tiles = spread(
            lookup_join(tile_nodes, self.contents, ["node"]), "tile"
        ).groupBy("tile")
        links = tiles.applyInArrow(find_links, "a long, b long, similarity double")
        if not spanning:
            return links
        return links.select("a", "b").union(
            members.filter("node != class").select("node", "class")
        )


@contextmanager
def _prepare_join(
    docs: DataFrame, width: int, threshold: float, n_orders: int
) -> Iterator[_StagedJoin]:
    if not 0 < threshold <= 1 or width < 1 or n_orders < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and width and n_orders at least 1."
        )
    spark = docs.sparkSession
    filters = PrefixFilters(Fraction(threshold).limit_denominator(10**6), n_orders)
    with lean_scratch(spark), temporary_folder(spark, "sets") as folder:
        with staging_scope(spark):
            corpus = Corpus.of(docs, "doc_id")
            sets = corpus.with_totals(
                [corpus.totals(partial(_document_frequencies, width))],
                partial(_ordered_sets, width, filters),
                "n_shingles long, digest binary, may_link boolean, largest_partner long, "
                "typicality double, prefix array<long>, shared binary",
                carry=True,
            )
            sets = save_table(
                sets.withColumn("node", F.monotonically_increasing_id()), folder
            )
        yield _StagedJoin(sets, filters)


def _save_result(rows: DataFrame) -> DataFrame:
    return save_table(rows, new_scratch_path(rows.sparkSession, "duplicates"))


@dataclass(frozen=True)
class JaccardLinks:
    """Result: `members(doc_id, n_shingles, set_id)` and `links(set_id1, set_id2, similarity)`."""

    members: DataFrame
    links: DataFrame


def jaccard_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> JaccardLinks:
    """Return each similar pair of distinct shingle sets once, and the documents with each set.

    A `set_id` is the minimum id of the documents with that set, all of which link to one another.
    The number of links is quadratic in the size of a near-duplicate group; `near_duplicate_classes`
    avoids that cost. See that function for the shingling rules and edge cases.
    """
    with _prepare_join(docs, width, threshold, n_orders) as join:
        links = join.links(spanning=False)
        for endpoint in "ab":
            set_ids = join.nodes.select("node", "least_id").toDF(
                endpoint, f"id_{endpoint}"
            )
            links = lookup_join(links, set_ids, [endpoint])
        members = lookup_join(join.sets, join.nodes.drop("node"), ["digest"], "left")
        endpoint_exprs = (
            "least(id_a, id_b) AS set_id1",
            "greatest(id_a, id_b) AS set_id2",
        )
        set_id_expr = "coalesce(least_id, doc_id) AS set_id"
        return JaccardLinks(
            _save_result(members.selectExpr("doc_id", "n_shingles", set_id_expr)),
            _save_result(links.selectExpr(*endpoint_exprs, "similarity")),
        )


def near_duplicate_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    A text's shingle set contains its distinct sequences of `width` words, after splitting on ASCII
    whitespace and lowercasing A-Z; a shorter text produces one shingle. Two rows are linked if
    their Jaccard similarity is at least `threshold`. `component_id` is the minimum id in the row's
    connected component.

    Null and empty texts have no shingles and no links; long texts are not truncated. The threshold
    is inclusive. Each row is a separate document, so duplicate rows link like any identical texts,
    and a shared id alone creates no link. Rows with a null id can link, but `component_id` is null
    only if all ids in the component are null. Empty input returns no rows. Other columns are
    ignored.
    """
    with _prepare_join(docs, width, threshold, n_orders) as join:
        components = connected_components(join.links(spanning=True))
        nodes = stage(
            join.nodes.join(components, "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            )
        )
        component_stats = nodes.groupBy("component").agg(
            F.min("least_id").alias("component_id"),
            F.sum("n_docs").alias("component_size"),
        )
        classes = lookup_join(nodes, component_stats, ["component"]).drop("node")
        return _save_result(
            lookup_join(join.sets, classes, ["digest"], "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(component_size, 1) AS component_size",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of `near_duplicate_classes`, preserving all columns.

    The row with the minimum id is kept. Null ids sort last, ties are broken by a row hash, and
    fully identical rows are deduplicated. The keys to drop or deduplicate are broadcast if they
    fit in `BROADCAST_BYTES`; otherwise a shuffle join is used.
    """
    key_col = unused_column_name(docs, "identity")
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_hash(docs).alias("hash")
    )
    texts = docs.select(row_key.alias("doc_id"), "text")
    classes = near_duplicate_classes(texts, width, threshold)
    # Only duplicates need a lookup. If there are few, broadcasting them avoids shuffling any text.
    duplicate_keys, (n_bytes, n_repeated) = stage_measured(
        classes.groupBy(F.col("doc_id").alias(key_col))
        .agg(F.count("*").alias("n_rows"), F.min("component_id").alias("winner"))
        .filter(f"n_rows > 1 OR winner != {key_col}")
        .selectExpr(key_col, f"winner = {key_col} AS wins"),
        f"struct(coalesce(sum(64 + octet_length(string({key_col}))), 0), count_if(wins))",
    )
    if n_bytes <= BROADCAST_BYTES:
        duplicate_keys = F.broadcast(duplicate_keys)
    keyed_docs = docs.withColumn(key_col, row_key)
    deduplicated = lookup_join(keyed_docs, duplicate_keys, [key_col], "left_anti")
    if n_repeated:
        exact_duplicates = lookup_join(
            keyed_docs, duplicate_keys.filter("wins"), [key_col], "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
