"""Tests for the physical plan properties that the jobs depend on at scale."""

import pytest
from pyspark.sql import functions as F

from peerfence import Evidence, Hashing, Vocabulary, find_outliers, staging
from peerfence.operators import set_joins
from peerfence.operators.facts import numeric_facts
from peerfence.operators.joins import lookup_join
from peerfence.operators.nearest import nearest_profiles
from peerfence.operators.ordering import get_top_n_per_group
from peerfence.operators.profiles import build_subject_profiles
from peerfence.plans import audits, detection
from peerfence.plans.tuning import minhash_recall
from peerfence.queries.outliers import large_groups
from peerfence.sources import ntriples
from peerfence.sources.ntriples import parse_lines
from peerfence.sources.tables import read_table, read_triples
from tests.helpers import (
    count_joined_rows,
    graph,
    number,
    make_profile_df,
    rows,
    make_subject_df,
    towns,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("method", ["exact", "hashing", "vocabulary"])
def test_detection_avoids_cross_joins_and_python_udfs(
    spark, sample_folder, monkeypatch, method
):
    plans, save_table = [], staging.save_table

    def spy_save_table(df, path):
        plans.append(get_physical_plan(df))
        return save_table(df, path)

    monkeypatch.setattr(staging, "save_table", spy_save_table)
    plans.append(
        get_physical_plan(find_outliers(read_triples(spark, sample_folder), method))
    )
    assert len(plans) > 3
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert operator not in "".join(plans)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    triples_df = read_triples(session, sample_folder)
    assert "EqualTo(object_kind,literal), In(datatype" in get_physical_plan(
        numeric_facts(triples_df)
    )
    read_schema = "ReadSchema: struct<subject:string,predicate:string,object:string>"
    assert read_schema in get_physical_plan(build_subject_profiles(triples_df))


def test_parser_regex_is_evaluated_once_per_line(spark, sample_folder):
    facts_df = numeric_facts(
        parse_lines(read_table(spark, sample_folder, "dump_lines"))
    )
    assert (
        sum(
            "regexp_replace" in operator
            for operator in get_physical_plan(facts_df).split("+- ")
        )
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    ranked_df = get_top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 5
    )
    assert "5, Partial" in get_physical_plan(ranked_df)


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    ids_df = session.range(0, 50_000, 1, 8)
    facts_df = ids_df.selectExpr("IF(id % 10 = 0, id, 0) AS key", "id AS value")
    counts_df = facts_df.groupBy("key").count()
    totals_df = (
        lookup_join(facts_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.expr("value / count")))
    )
    assert len(totals_df.collect()) == 5000
    assert "skew=true" in get_physical_plan(totals_df)


def make_tied_feature_sets(count):
    return {
        f"s{index:04}": {*"abcdefghi", f"H{index}hypernym"} for index in range(count)
    }


def test_nearest_profiles_prunes_tied_candidates(spark, monkeypatch):
    join_row_counts = count_joined_rows(monkeypatch, set_joins)
    nearest_df = nearest_profiles(make_profile_df(spark, make_tied_feature_sets(1000)))
    assert sum(join_row_counts) < 20 * 1000
    assert rows(
        nearest_df.where("profile_id = 's0002'"), "rank_no", "other_id", "jaccard"
    ) == [
        (rank, f"s000{other}", 9 / 11)
        for rank, other in enumerate([0, 1, 3, 4, 5], start=1)
    ]


def test_minhash_recall_counts_pairs_with_one_join_and_no_extra_shuffle(spark):
    methods = {"hashing": Hashing(), "vocabulary": Vocabulary()}
    recall_df = minhash_recall(
        make_profile_df(spark, make_tied_feature_sets(100)), methods
    )
    plan = get_physical_plan(recall_df)
    assert plan.count("Join") == 1 and plan.count("Exchange") == 3
    assert rows(recall_df, "band", "n_true") == [(8, 4950)]


def test_types_with_identical_subjects_are_grouped_before_join(spark, monkeypatch):
    join_row_counts = count_joined_rows(monkeypatch, audits)
    token_sets = {
        "busy": {"Agent", *(f"T{index}" for index in range(4000))},
        "plain": {"Agent"},
    }
    candidates_df = audits.supertype_candidates(make_subject_df(spark, token_sets))
    assert rows(candidates_df) == [
        ("Agent", 2, 1.0, 4000, True)
    ] and join_row_counts == [5]


def test_large_groups_are_counted_without_computing_fences(
    spark, sample_folder, monkeypatch
):
    monkeypatch.delattr(detection, "group_fences")
    assert "partial_count" in get_physical_plan(large_groups(spark, sample_folder))


def test_skewed_untyped_subject_is_salted(spark):
    session = spark.newSession()
    session.conf.set(staging.TASK_ROWS_SETTING, "100")
    skewed_triples = [number("Register", "entry", value) for value in range(200)]
    evidence = Evidence.of(graph(session, [*towns([1, 2]), *skewed_triples]))
    joined_df = evidence.join_by_subject(evidence.facts, evidence.eligible, "left")
    assert "salt" in get_physical_plan(joined_df) and joined_df.count() == 202
    assert evidence.eligible.count() == 2


def test_ingest_writes_parsed_lines_once(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(ntriples, "stage")
    # The last line is deliberately truncated.
    (tmp_path / "a.nt").write_text("<a:s> <a:p> <a:o> .\n# comment\n<a:s> <a\n")
    triples_df = ntriples.ingest_ntriples(
        spark, f"{tmp_path}/a.nt", f"{tmp_path}/table"
    )
    assert rows(triples_df) == [("a:s", "a:p", "a:o", "iri", None, None)]
    malformed_df = spark.read.parquet(f"{tmp_path}/table/line_kind=malformed")
    assert rows(malformed_df, "line_text") == [("<a:s> <a",)]
