"""Check that the approximate queries stay within their error bounds."""

import math
import random

import pytest

from peerfence.operators.quartiles import estimate_group_quartiles
from peerfence.plans.audits import compute_predicate_statistics
from peerfence.plans.tuning import estimate_pair_volume
from peerfence.queries import facts, outliers, sql, tuning
from tests.helpers import (
    arrow_to_rows,
    assert_same_rows,
    graph,
    number,
    make_profile_df,
    random_token_sets,
    rows,
    run_sql,
    similarity,
    make_df,
)


def assert_within_one_percent_of_rank(values, q1, q3):
    sorted_values, n = sorted(values), len(values)
    for quantile, estimate in ((0.25, q1), (0.75, q3)):
        low = math.floor((quantile - 0.01) * (n + 1))
        high = math.ceil((quantile + 0.01) * (n + 1))
        assert (
            sorted_values[max(low, 1) - 1]
            <= estimate
            <= sorted_values[min(high, n) - 1]
        )


def test_approx_quartiles_of_small_large_and_tied_groups(spark):
    rng = random.Random(4)
    groups = {
        n: [rng.lognormvariate(0, 3) for _ in range(n)] for n in (1, 2, 11, 12, 60_000)
    }
    groups[0] = [-0.0, 0.0, 1.0] * 50
    records = [(key, value) for key, values in groups.items() for value in values]
    actual = rows(
        estimate_group_quartiles(
            make_df(spark, "key int, value double", records), ["key"]
        )
    )
    assert {key: n for key, n, _, _ in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for key, _, q1, q3 in actual:
        assert_within_one_percent_of_rank(groups[key], q1, q3)


def test_approx_fences_and_outliers(spark, either_folder):
    query = f"FROM ({sql.load_query_sql('comparison_groups')}) WHERE tested"
    groups = {}
    for *fact, cohort, _, _ in arrow_to_rows(run_sql(either_folder, query)):
        groups.setdefault((cohort, fact[1]), []).append(fact)

    fences = rows(outliers.approx_group_fences(spark, either_folder))
    assert {row[:2]: row[2] for row in fences} == {
        key: len(group) for key, group in groups.items()
    }
    expected = []
    for cohort, prop, _, q1, q3, lower, upper in fences:
        group = groups[cohort, prop]
        assert_within_one_percent_of_rank([fact[3] for fact in group], q1, q3)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        outlier_facts = [fact for fact in group if not lower <= fact[3] <= upper]
        expected += [(*fact, cohort, lower, upper) for fact in outlier_facts]
    assert_same_rows(rows(outliers.approx_outliers(spark, either_folder)), expected)


def test_distinct_counts_are_within_five_percent(spark, either_folder):
    query = """SELECT predicate, count(*), count(*) FILTER (object_kind = 'literal'),
                   count(DISTINCT subject), count(DISTINCT object) FROM triples GROUP BY 1"""
    exact = {row[0]: row for row in arrow_to_rows(run_sql(either_folder, query))}
    actual = rows(facts.approx_predicate_statistics(spark, either_folder))
    assert {row[:3] for row in actual} == {row[:3] for row in exact.values()}
    for row in actual:
        for estimate, count in zip(row[3:], exact[row[0]][3:]):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_empty_string_counts_as_distinct_object(spark):
    triples_df = graph(spark, [number("s", "p", lexical) for lexical in ("", "", "1")])
    statistics_df = compute_predicate_statistics(triples_df)
    assert rows(statistics_df, "n_rows", "est_subjects", "est_objects") == [(3, 1, 2)]


def test_pair_volume_of_a_small_graph_is_exact(spark, either_folder):
    pairs_sql = sql.load_query_sql("similar_profiles_exact")
    query = f"SELECT sum(n_subject_pairs)::DOUBLE FROM ({pairs_sql})"
    estimates_df = tuning.approx_pair_volume(spark, either_folder)
    volume = dict(rows(estimates_df, "threshold_pct", "est_pairs"))
    assert [(volume[60],)] == arrow_to_rows(run_sql(either_folder, query))
    assert volume[50] >= volume[60] >= volume[70] >= volume[80] >= volume[90] > 0


def test_pair_volume_counts_every_pair(either_spark):
    token_sets = random_token_sets(10, count=600)
    sets = list(token_sets.values())
    expected_count = sum(
        similarity(left, right) > 0.6 for left in sets for right in sets
    )
    result_df = estimate_pair_volume(make_profile_df(either_spark, token_sets), [60])
    assert rows(result_df) == [(60, len(token_sets), expected_count)]


@pytest.mark.parametrize("n_subjects", [49_999, 50_000])
def test_disjoint_profiles_produce_only_self_pairs(spark, n_subjects):
    token_sets = {f"s{index}": {f"T{index}"} for index in range(n_subjects)}
    result_df = estimate_pair_volume(make_profile_df(spark, token_sets), [60])
    assert rows(result_df) == [(60, n_subjects, n_subjects)]
