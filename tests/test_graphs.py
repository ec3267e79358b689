"""Tests for connected components, shortest paths and PageRank."""

import pytest

from peerfence.operators.graphs import connected_components, page_rank, shortest_paths
from tests.helpers import assert_same_rows, rows, make_df


def test_components_of_chains_stars_cycles_and_self_loops(spark):
    edges = [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(150)]
    edges += [(f"star{i}", "star") for i in range(40)]
    edges += [
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("ring2", "ring1"),
    ]
    edges += [("loop", "loop")]
    actual = rows(connected_components(make_df(spark, "a string, b string", edges)))
    assert sorted(node for node, _ in actual) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node[:4] == component[:4] for node, component in actual)
    assert len({component for _, component in actual}) == 4


def test_shortest_paths_match_bfs_on_cyclic_graph(spark):
    edges = [(i, i + 1) for i in range(11)] + [(2, 6), (4, 0), (3, 3), (0, 1)]
    expected = []
    for source in range(12):
        visited, distance = {source}, 0
        while frontier := {b for a, b in edges if a in visited} - visited:
            visited, distance = visited | frontier, distance + 1
            expected += [(source, target, distance) for target in frontier]
    assert_same_rows(
        rows(shortest_paths(make_df(spark, "source int, target int", edges))), expected
    )


def test_page_rank_matches_power_iteration(spark):
    targets = {"a": "bc", "b": "c", "c": "ad", "d": "", "e": ""}
    expected = dict.fromkeys(targets, 1.0)
    for _ in range(4):
        dangling_rank = sum(
            expected[node] for node in targets if not targets[node]
        ) / len(targets)
        incoming_rank = {
            node: sum(
                expected[s] / len(targets[s]) for s in targets if node in targets[s]
            )
            for node in targets
        }
        expected = {
            node: 0.15 + 0.85 * (incoming_rank[node] + dangling_rank)
            for node in targets
        }

    edges = [(source, target) for source in targets for target in targets[source]] + [
        ("e", None)
    ]
    result_df = page_rank(
        make_df(spark, "source string, target string", edges), iterations=4
    )
    assert dict(rows(result_df)) == pytest.approx(expected)


def test_empty_graphs_return_empty_results(spark):
    empty_df = make_df(spark, "source string, target string", [])
    assert rows(connected_components(empty_df.toDF("a", "b"))) == []
    assert rows(shortest_paths(empty_df)) == []
    assert rows(page_rank(empty_df, iterations=1)) == []
