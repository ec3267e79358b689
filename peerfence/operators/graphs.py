"""Iterative graph algorithms. Every step is staged, so executor loss recomputes at most one step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.joins import lookup_join
from peerfence.staging import IterationStager, stage, stage_measured


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Assign each `node` a `leader`: the node with the lowest hash in its closed neighbourhood.

    On odd steps, a degree-1 node always picks its neighbour, which contracts a star in one step.
    Doing so on every step would make the endpoints of an isolated edge swap indefinitely.
    """
    node, neighbour = (
        f"struct(xxhash64({step}, {col}) AS turn, {col} AS node)" for col in "ab"
    )
    exclude_self = "count(*) = 1" if step % 2 else "false"
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .groupBy("a")
        .agg(F.expr(f"least(IF({exclude_self}, NULL, {node}), min({neighbour})).node"))
        .toDF("node", "leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(column, "successor"), [column], "left")
    return joined.withColumn(column, F.coalesce("successor", column)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each endpoint of edges `(a, b)`; `component` is a member node.

    Uses randomised contraction (Bögeholz et al., ICDE 2020): merging every node into a leader
    shrinks the graph by a constant fraction per step for any topology, including long chains.
    """
    edges = stage(_to_undirected(edges))
    leader_maps = []
    while True:
        leaders = _select_leaders(edges, step=len(leader_maps))
        leader_maps.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders), "b", leaders
        ).filter("a != b")
        edges, n_edges = stage_measured(_to_undirected(contracted))
        if not n_edges:
            break
    # Compose the mappings from the smallest graph to the largest, so each is processed only once.
    components = leader_maps.pop()
    while leader_maps:
        components = _replace_with_leaders(leader_maps.pop(), "leader", components)
    return components.toDF("node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length `(source, target, n_steps)` for each reachable node pair.

    `edges` has `(source, target)`. Paths from a node to itself are excluded. Each iteration joins
    the longest known paths to all known paths, which doubles the search depth.
    """
    direct = edges.filter("source != target").selectExpr(
        "source", "target", "1 AS n_steps"
    )
    paths, max_length = stage_measured(direct.distinct(), "max(n_steps)")
    depth = 1
    while max_length == depth:
        suffixes = paths.selectExpr(
            "source AS target", "target AS end", "n_steps AS more_steps"
        )
        extended = lookup_join(
            paths.filter(f"n_steps = {depth}"), suffixes, ["target"]
        ).selectExpr("source", "end AS target", "n_steps + more_steps AS n_steps")
        shortest = (
            paths.union(extended.filter("source != target"))
            .groupBy("source", "target")
            .agg(F.expr("min(n_steps) AS n_steps"))
        )
        paths, max_length = stage_measured(shortest, "max(n_steps)")
        depth *= 2
    return paths


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as `(node, importance)`. Ranks start at 1 and always sum to the node count.

    `edges` holds distinct `(source, target)` rows; a null target declares a node without adding an
    edge. Dangling nodes (no outgoing edges) distribute their rank evenly across all nodes.
    """
    edges = stage(edges)
    nodes, n_nodes = stage_measured(
        edges.selectExpr("stack(2, source, target, target, NULL) AS (node, leads_to)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("count(leads_to) AS degree"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    sources = nodes.selectExpr("node AS source", "id", "degree")
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    indexed_edges = stage(
        lookup_join(
            lookup_join(edges, sources, ["source"]), targets, ["target"]
        ).select("id", "degree", "target_id")
    )

    # A node's rank is the sum of its incoming contributions plus a uniform `base_rank`: an equal
    # share of the rank not propagated along edges (teleportation and dangling nodes).
    contribs = nodes.selectExpr("id", "0D AS received").limit(0)
    base_rank = 1.0
    stager = IterationStager()
    for _ in range(iterations):
        contrib_sql = f"{damping}D * sum(({base_rank!r}D + coalesce(received, 0)) / degree) AS received"
        contribs, total = stager.stage_measured(
            lookup_join(indexed_edges, contribs, ["id"], "left")
            .groupBy(F.expr("target_id AS id"))
            .agg(F.expr(contrib_sql)),
            "coalesce(sum(received), 0)",
        )
        base_rank = 1 - total / max(n_nodes, 1)
    return nodes.join(contribs, "id", "left").selectExpr(
        "node", f"{base_rank!r}D + coalesce(received, 0) AS importance"
    )
