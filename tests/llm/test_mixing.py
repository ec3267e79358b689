"""Test data mixing: hand-computed targets, min-cost flow against brute force, and sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from peerfence.llm.flow import capped_targets, min_cost_max_flow
from peerfence.llm.mixing import round_robin_weights, plan_mix
from tests.helpers import make_df
from tests.llm.corpora import make_edge_case_records, assert_same_multiset, words


def test_capped_targets_redistribute_excess():
    caps = {"a": 100, "b": 900, None: 300, "x": 5}
    targets = capped_targets(600, {"a": 3, "b": 1, None: 2}, caps)
    assert targets == pytest.approx({"a": 100, None: 300, "b": 200, "x": 0})
    assert capped_targets(50, {"a": 1, "b": 1}, {"a": 0, "b": 20}) == {"a": 0, "b": 20}


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_max_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.randint(0, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 3) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def evaluate_flow(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, arc_flows):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = all(
            outflow[p] <= 2 * sizes[p] for p in sizes
        ) and inflow <= Counter(quotas)
        return (
            is_feasible,
            sum(arc_flows),
            -sum(n + max(0, n - sizes[p]) for p, n in outflow.items()),
        )

    flow = min_cost_max_flow(sizes, quotas, max_copies=2, steps=1)
    actual = evaluate_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
    assert actual == max(map(evaluate_flow, product(range(4), repeat=len(arcs))))


def test_upsampling_is_distributed_evenly():
    flow = min_cost_max_flow(
        {("a",): 1600, ("a", "b"): 3200}, {"a": 7200, "b": 0}, max_copies=2
    )
    assert flow == {("a",): {"a": 2400}, ("a", "b"): {"a": 4800}}


def test_overlapping_sources_meet_quotas_without_unnecessary_duplicates(spark):
    memberships = [["web"]] * 100 + [["web", "news"], ["news", "web", "news"]] * 50
    records = [(n, f"{n} " * 10, sources) for n, sources in enumerate(memberships)]
    records += [(200, "no source", None), (201, "no source", [])]
    docs_df = make_df(spark, "doc_id long, text string, sources array<string>", records)
    plan = plan_mix(
        docs_df, {"web": 1, "news": 1}, budget=2000 / 2004, sources="sources"
    )
    assert plan.source_sizes == {"web": 2000, "news": 1000, None: 4}
    assigned_sources = [
        row.drawn_for for row in plan.draw(docs_df).sort("doc_id").collect()
    ]
    assert assigned_sources == [["web"]] * 100 + [["news"]] * 100 + [[], []]
    with pytest.raises(ValueError):
        plan_mix(docs_df, {}, sources="sources", max_memberships=3)


def test_each_source_is_within_half_a_document_of_target(spark, crowded_spark):
    rng = random.Random(3)
    sources = rng.choices(["hot", "B", "￿", "\U0001f332", None], [9, 1, 3, 3, 3], k=500)
    records = [
        (n, "w " * rng.randint(0, 40), source) for n, source in enumerate(sources)
    ]
    schema = "doc_id long, text string, source string"

    def run_mix(session, rows, seed=0):
        docs_df = make_df(session, schema, rows)
        plan = plan_mix(docs_df, round_robin_weights(3, 1, 2), budget=1.5, seed=seed)
        return plan, Counter(map(tuple, plan.mix(docs_df).collect()))

    plan, row_counts = run_mix(spark, records)
    assert plan.targets["B"] == 2 * plan.source_sizes["B"]
    assert sum(plan.targets.values()) == pytest.approx(
        1.5 * sum(plan.source_sizes.values())
    )
    for source, target in plan.targets.items():
        n_words = sum(
            n * len(words(text))
            for (_, text, row_source), n in row_counts.items()
            if row_source == source
        )
        assert abs(n_words - target) <= 20.5
    assert set(row_counts.values()) == {1, 2}
    assert (
        run_mix(crowded_spark, records[::-1])[1]
        == row_counts
        != run_mix(spark, records, seed=1)[1]
    )


def test_sampling_edge_case_rows_preserves_input_columns(spark):
    records = [(*record, None) for record in make_edge_case_records()] + [
        (1, "", "wordless")
    ]
    docs_df = make_df(spark, "doc_id long, text string, source string", records)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["pattern", "turn", "cuts", "draws", "size"], F.lit(1))
    )
    expected = [(*record, 1, 1, 1, 1, 1) for record in records if words(record[1])] * 2
    assert_same_multiset(
        plan_mix(docs_df, round_robin_weights(1), budget=9).mix(docs_df).collect(),
        expected,
    )
    assert (
        plan_mix(docs_df.limit(0), round_robin_weights(1)).mix(docs_df).collect() == []
    )
