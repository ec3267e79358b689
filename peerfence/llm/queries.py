"""Queries that run the corpus operators with production settings on the tables in a data folder.

Each query takes `(spark, folder)` and returns one flat row per document. The folder contains the
Parquet tables `documents(doc_id, text, source, ...)`, `labels(doc_id, quality, toxic)` and
`benchmark(item_id, text)`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.llm.columns import in_fold, format_spans, coalesce_text, word_count
from peerfence.llm.decontamination import find_contamination
from peerfence.llm.jaccard_join import near_duplicate_classes
from peerfence.llm.language_model import score_by_language_model
from peerfence.llm.licenses import scan_licenses
from peerfence.llm.mixing import MixPlan, round_robin_weights, plan_mix
from peerfence.llm.quality_classifier import (
    fit_quality_model,
    with_quality_score,
    with_statistics,
)
from peerfence.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_quality_rules
from peerfence.llm.secret_scan import (
    MODEL_KIND,
    PATTERNS,
    fit_secret_model,
    with_secrets,
)
from peerfence.llm.sharding import assign_shards, shard_for_key
from peerfence.llm.toxicity import fit_from_labels, with_toxicity
from peerfence.staging import stage

N_SHARDS = 8


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read `<folder>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a 150% word budget, round-robin source weights 3, 1, 2 and up to 2 copies."""
    return plan_mix(docs, round_robin_weights(3, 1, 2), budget=1.5, max_copies=2)


def _training_labels(
    spark: SparkSession, folder: str, column: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, folder, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(column).alias("label"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    held_out = in_fold(2, 4)
    docs = read_corpus_table(spark, folder)
    features_df = stage(with_statistics(docs).select("doc_id", "statistics"))
    model = fit_quality_model(
        features_df, _training_labels(spark, folder, "quality", held_out)
    )
    return with_quality_score(features_df, model).select(
        _prediction_columns(held_out, 0.7)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, rule results, and whether it is too short or repetitive."""
    return apply_quality_rules(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (TOO_SHORT.broken() | REPETITIVE.broken()).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document log10 probabilities from a trigram model trained on 6/7 of the corpus."""
    model = score_by_language_model(
        read_corpus_table(spark, folder), held_out=in_fold(2, 7)
    )
    return model.scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.size.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    matches_df = scan_licenses(read_corpus_table(spark, folder))
    return matches_df.withColumn("license_ids", F.array_join("license_ids", ","))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count `standard_mix` samples from each document, with its source's target."""
    docs = read_corpus_table(spark, folder).select(
        "doc_id", "text", F.col("source").cast("string")
    )
    plan = standard_mix(docs)
    sample_df = plan.draw(docs).select(
        "doc_id",
        "source",
        word_count().alias("size"),
        F.size("drawn_for").alias("copies"),
    )
    sources_df = plan.source_table(spark)
    return sample_df.join(
        sources_df, sample_df["source"].eqNullSafe(sources_df["source"])
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        sample_df["source"],
        "copies",
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each document's regex match counts and digest, plus all regex and model spans.

    A regex span covers the whole match, so an assignment's span starts at the keyword.
    The model is trained on the reviewed `findings`, which are not stored in the data folder.
    """

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"] == kind)

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != MODEL_KIND)
    return with_secrets(docs, fit_secret_model(findings), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(pattern_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, keyed by ID, and its shard after adding one shard."""
    docs = read_corpus_table(spark, folder).select(
        "doc_id",
        (F.octet_length(coalesce_text()).cast("long") + 1).alias("size"),
        F.crc32(coalesce_text()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", N_SHARDS + 1)
    return assign_shards(docs, N_SHARDS).withColumn("grown_shard", shard_after_resize)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return near_duplicate_classes(
        read_corpus_table(spark, folder), width=4, threshold=0.85
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(
        read_corpus_table(spark, folder), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability and spans, training on 80% of the labels."""
    held_out = in_fold(0, 5)
    docs = read_corpus_table(spark, folder)
    model = fit_from_labels(docs, _training_labels(spark, folder, "toxic", held_out))
    spans = format_spans(F.col("spans"), "start", "end").alias("spans")
    return with_toxicity(docs, model).select(
        *_prediction_columns(held_out, 0.5), "n_toxic_words", spans
    )
