"""Tests for the queries on the sample data, using production settings."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from peerfence.llm import definitions, queries
from tests.helpers import make_arrow_table, assert_same_table, make_df
from tests.llm.corpora import documents, make_edge_case_records, words


def read_sample_table(data_dir, name="documents"):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def result(query, spark, data_dir):
    """Run a query, assert one row per document, and return the rows joined with the document text."""
    result_pdf = query(spark, data_dir).toPandas()
    docs_pdf = read_sample_table(data_dir)
    assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
    return result_pdf.merge(docs_pdf[["doc_id", "text"]]).sort_values(
        "doc_id", ignore_index=True
    )


def compute_fold_ids(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.quality_verdicts, definitions.QUALITY_VERDICTS_SQL, id="verdicts"
        ),
        pytest.param(
            queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL, id="duplicates"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, tmp_path, query, statement):
    records = [
        *read_sample_table(sample_folder)[["doc_id", "text"]].values,
        *make_edge_case_records(),
    ]
    docs = make_arrow_table("doc_id long, text string", records)
    pq.write_table(docs, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(query(spark, str(tmp_path)).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds", "cutoff"),
    [
        (queries.quality_scores, "quality", 2, 4, 0.7),
        (queries.toxicity_scores, "toxic", 0, 5, 0.5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_folder, tmp_path, query, label, fold, n_folds, cutoff
):
    scores_pdf = result(query, spark, sample_folder)
    labels_pdf = read_sample_table(sample_folder, "labels")
    assert (
        scores_pdf.held_out == (compute_fold_ids(scores_pdf.doc_id, n_folds) == fold)
    ).all()
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= cutoff)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= 0.95

    labels_pdf.loc[compute_fold_ids(labels_pdf.doc_id, n_folds) == fold, label] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    no_metadata_pdf = read_sample_table(sample_folder).assign(lang="", source="")
    no_metadata_pdf.to_parquet(tmp_path / "documents.parquet")
    assert list(result(query, spark, str(tmp_path)).score) == pytest.approx(
        list(scores_pdf.score)
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_folder
):
    scores_pdf = result(queries.language_model_scores, spark, sample_folder)
    assert (scores_pdf.held_out == (compute_fold_ids(scores_pdf.doc_id, 7) == 2)).all()
    assert (
        scores_pdf.train_tokens == scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    ).all()
    assert (
        scores_pdf.score[scores_pdf.held_out].sum()
        > scores_pdf.base_score[scores_pdf.held_out].sum()
    )


def test_detects_license_from_notice(spark, sample_folder):
    matches_pdf = result(queries.license_matches, spark, sample_folder)
    has_notice = matches_pdf.text.map(
        lambda text: "Released under the MIT License." in text.split("\n")
    )
    assert (
        has_notice.any()
        and matches_pdf.license_ids[has_notice].str.contains("MIT").all()
    )
    assert (
        matches_pdf.license_ids[~matches_pdf.text.str.contains("(?i)licen|rights")]
        == ""
    ).all()


def test_source_mix_meets_per_source_targets(spark, sample_folder):
    mix_pdf = result(queries.source_mix, spark, sample_folder)
    assert (
        mix_pdf["size"] == mix_pdf.text.map(words).map(len)
    ).all() and mix_pdf.copies.between(0, 2).all()
    source_stats = mix_pdf.groupby("source").agg(
        size=("size", "sum"),
        longest=("size", "max"),
        taken=("taken", "sum"),
        target=("target", "max"),
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2 + 1
    ).all()
    target_per_weight = (
        source_stats.target / ([3, 1, 2] * len(source_stats))[: len(source_stats)]
    )
    assert (
        target_per_weight[source_stats.target < 2 * source_stats["size"]].std() < 1e-6
    )


def test_resharding_moves_documents_only_to_new_shard(spark, sample_folder):
    sharded_pdf = result(queries.shard_assignments, spark, sample_folder)
    text_bytes = sharded_pdf.text.str.encode("utf-8")
    assert (sharded_pdf["size"] == text_bytes.map(len) + 1).all()
    assert (sharded_pdf.text_crc32 == text_bytes.map(zlib.crc32)).all()
    assert set(
        sharded_pdf.grown_shard[sharded_pdf.grown_shard != sharded_pdf.shard]
    ) == {8}


def test_documents_containing_full_benchmark_item_are_contaminated(
    spark, sample_folder
):
    result_pdf = result(queries.benchmark_contamination, spark, sample_folder)
    assert 0 < result_pdf.contaminated.mean() < 0.2
    assert (result_pdf.items_sha256[~result_pdf.contaminated] == sha256("")).all()
    for item in read_sample_table(sample_folder, "benchmark").itertuples():
        matches_pdf = result_pdf[result_pdf.text.str.contains(item.text, regex=False)]
        assert matches_pdf.contaminated.all()
        assert (
            matches_pdf.items_sha256[matches_pdf.n_items == 1]
            == sha256(str(item.item_id))
        ).all()


def test_secret_report_orders_spans_by_start_and_kind(spark):
    # The token is made up for the test.
    docs_df = documents(spark, [(1, f"é token={'a' * 24}"), (2, None)])
    findings_df = make_df(spark, "text string, start int, end int, label int", [])
    expected_spans = "assign:2:32,hex:8:32"
    assert queries.secret_report(docs_df, findings_df).sort("doc_id").collect() == [
        (1, 1, 0, 1, sha256(expected_spans), expected_spans),
        (2, 0, 0, 0, sha256(""), ""),
    ]


def test_secret_report_spans_full_assignment_when_value_meets_min_length(spark):
    # The credentials are made up for the test.
    text = f"\U0001f332 password=12345 Api_Key\" : 'abcdef' secret=AKIA{'X' * 16}"
    findings_df = make_df(spark, "text string, start int, end int, label int", [])
    expected_spans = "assign:17:35,assign:37:64,access:44:64"
    report_df = queries.secret_report(documents(spark, [(1, text)]), findings_df)
    assert report_df.collect() == [(1, 2, 1, 0, sha256(expected_spans), expected_spans)]
