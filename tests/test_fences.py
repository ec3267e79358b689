"""Tests for quartiles, IQR fences and iterative outlier removal."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerfence.operators import quartiles as quartile_steps
from peerfence.operators.fences import group_fences, iqr_outliers
from peerfence.operators.peeling import find_outliers_iteratively
from peerfence.operators.quartiles import (
    compute_group_quartiles,
    compute_pooled_quartiles,
)
from peerfence.plans.detection import Detection
from peerfence.plans.variants import find_small_group_outliers
from peerfence.settings import FenceRule
from tests.helpers import assert_same_rows, graph, hypernym, rows, make_df, typed
from tests.helpers import number as fact

ONE_TO_TEN = list(range(1, 11))


def create_values_df(spark, groups):
    records = [
        (key, float(value)) for key, values in groups.items() for value in values
    ]
    return make_df(spark, "key string, value double", records)


def compute_quartiles(values):
    return tuple(
        np.percentile(np.array(values, float), [25, 75], method="weibull").tolist()
    )


def test_hand_computed_fences(either_spark):
    groups = {
        "estimator": [*ONE_TO_TEN, 17],
        "on the fence": [*ONE_TO_TEN, 18],
        None: [*ONE_TO_TEN, 19],
        "both tails": [-50, *ONE_TO_TEN, 60],
        "constant": [5] * 10 + [6],
        "too small": [*range(1, 10), 1000],
    }
    values_df = create_values_df(either_spark, groups)
    assert_same_rows(
        rows(group_fences(values_df, ["key"]), "key", "q1", "q3", "lower", "upper"),
        [(key, 3.0, 9.0, -6.0, 18.0) for key in ("estimator", "on the fence", None)]
        + [("both tails", 2.25, 8.75, -7.5, 18.5), ("constant", 5.0, 5.0, 5.0, 5.0)],
    )
    assert_same_rows(
        rows(iqr_outliers(values_df, ["key"]), "key", "value"),
        [(None, 19.0), ("both tails", -50.0), ("both tails", 60.0), ("constant", 6.0)],
    )


def test_iqr_outliers_supports_arbitrary_key_and_value_columns(spark):
    prices_df = make_df(
        spark, "`shop name` string, price int", [("a", p) for p in [*ONE_TO_TEN, 19]]
    )
    result_df = iqr_outliers(prices_df, ["shop name"], "price")
    assert rows(result_df) == [("a", 19, 11, 3.0, 9.0, 6.0, -6.0, 18.0, "high")]


def test_non_finite_values_and_overflowing_fences_produce_no_outliers(spark):
    groups = {
        "a": [*ONE_TO_TEN, float("inf"), float("nan")],
        "b": [-1.7e308] * 3 + [1.7e308] * 8,
    }
    assert rows(iqr_outliers(create_values_df(spark, groups), ["key"])) == []


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-50, 50), min_size=1, max_size=30),
        min_size=10,
        max_size=30,
    )
)
def test_quartiles_match_numpy(spark, samples):
    groups = {str(index): values for index, values in enumerate(samples)}
    expected = [
        (key, len(values), *compute_quartiles(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        rows(compute_group_quartiles(create_values_df(spark, groups), ["key"])),
        expected,
    )


def test_bucketing_large_groups_matches_sorting_exactly(spark, crowded_spark):
    rng = random.Random(1)
    groups = {
        "all magnitudes": [
            sign * 10.0**power for power in range(-320, 300, 7) for sign in (1, -1)
        ],
        "one wild value": [1e300, *(rng.random() for _ in range(500))],
        "last bits only": [1 + index * 2.0**-52 for index in range(200)]
        + [1.001, 1.000001],
        "mostly ties": [0.0, -0.0] * 100 + [rng.gauss(0, 1) for _ in range(300)],
        "one value": [7] * 50,
        "tiny": [3, 1],
    }
    sort_based = rows(compute_group_quartiles(create_values_df(spark, groups), ["key"]))
    assert (
        rows(compute_group_quartiles(create_values_df(crowded_spark, groups), ["key"]))
        == sort_based
    )
    assert_same_rows(
        sort_based, [(k, len(v), *compute_quartiles(v)) for k, v in groups.items()]
    )


def test_pooled_quartiles_use_weighted_sums_of_bundles(spark):
    rng = random.Random(2)
    bundles = {name: [float(rng.randrange(5000)) for _ in range(700)] for name in "abc"}
    bundles["ab"], bundles["bc"] = (
        bundles["a"] + bundles["b"],
        bundles["b"] + bundles["c"],
    )
    value_counts = [
        (name, "p", value, 1) for name, values in bundles.items() for value in values
    ]
    weights = [("all", "p", "ab", 1), ("all", "p", "bc", 1), ("all", "p", "b", -1)]
    weights += [("ends", "p", "a", 1), ("ends", "p", "c", 1), ("none", "q", "a", 1)]
    result_df = compute_pooled_quartiles(
        make_df(
            spark,
            "bundle string, property string, value double, count long",
            value_counts,
        ),
        make_df(
            spark, "pool string, property string, bundle string, weight long", weights
        ),
    )
    pools = {"all": bundles["ab"] + bundles["c"], "ends": bundles["a"] + bundles["c"]}
    assert_same_rows(
        rows(result_df),
        [(k, "p", len(v), *compute_quartiles(v)) for k, v in pools.items()],
    )


def test_only_pools_with_candidate_outliers_are_refined(spark, monkeypatch):
    pool_counts = []
    original_cut_pools = quartile_steps._cut_pools

    def spy_cut_pools(requests_df, *args):
        pool_counts.append(requests_df.select("pool").distinct().count())
        return original_cut_pools(requests_df, *args)

    monkeypatch.setattr(quartile_steps, "_cut_pools", spy_cut_pools)
    # Each of these subjects forms a singleton cohort whose pool includes the hub's 99 heights.
    heights = {
        f"s{height}": [height] for height in (-52, -51.5, 30, 50, 70, 151.5, 152)
    }
    triples = [typed(name, name) for name in heights]
    for name, values in {**heights, "hub": range(1, 100)}.items():
        triples += [
            typed(name, "A"),
            typed(name, "B"),
            *(fact(name, "height", h) for h in values),
        ]
    result_df = find_small_group_outliers(Detection.of(graph(spark, triples)))
    expected = [(-52.0, 100, -51.5, 150.5), (152.0, 100, -50.5, 151.5)]
    assert rows(result_df, "value", "n", "lower", "upper") == expected
    assert pool_counts == [7, 4]


def find_iterative_outliers_in_memory(key, values):
    removed = []
    for iteration in range(1, len(values)):
        q1, q3 = compute_quartiles(values)
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        outliers = [value for value in values if not lower <= value <= upper]
        if len(values) <= 10 or not outliers:
            break
        removed += [
            (key, float(value), iteration, len(values), lower, upper)
            for value in outliers
        ]
        values = [value for value in values if lower <= value <= upper]
    return removed


def test_iterative_removal_detects_masked_outliers(either_spark):
    groups = {
        "hidden": [*range(1, 13), 22, 24, 1000, 2000],
        "shrinks too far": [*range(1, 10), 18, 1000],
        "clean": list(range(20)),
        "tiny": [1, 1000],
    }
    expected = [
        row
        for key, values in groups.items()
        for row in find_iterative_outliers_in_memory(key, values)
    ]
    assert max(row[2] for row in expected) > 1
    assert_same_rows(
        rows(
            find_outliers_iteratively(create_values_df(either_spark, groups), ["key"])
        ),
        expected,
    )


@pytest.mark.parametrize(
    "settings_", [{"size_limit": -1}, {"k": -0.5}, {"k": float("nan")}]
)
def test_fence_rule_rejects_invalid_settings(settings_):
    with pytest.raises(ValueError):
        FenceRule(**settings_)
