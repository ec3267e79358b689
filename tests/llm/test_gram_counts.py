"""Test corpus-wide n-gram counts, with direct and relayed shuffles, against in-memory counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from peerfence.llm import gram_counts
from peerfence.llm.gram_counts import Corpus, ngram_keys
from peerfence.staging import TASK_ROWS_SETTING
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_records,
    generate_prose,
    assert_same_multiset,
    words,
)


@pytest.fixture
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 50)
    return session


def compute_bigram_totals(corpus):
    """Return one row per document and the number of distinct bigrams.

    Each row lists the corpus-wide count of the bigram ending at each word.
    """

    def get_bigram_keys(block):
        return ngram_keys(block.words, block.offsets, 2)

    def map_totals_to_words(block, totals):
        _, inverse = np.unique(get_bigram_keys(block), return_inverse=True)
        return {
            "totals": pa.ListArray.from_arrays(
                block.offsets.astype(np.int32), totals[inverse]
            )
        }

    totals = corpus.totals(
        lambda block: np.unique(get_bigram_keys(block), return_counts=True)
    )
    result_df = corpus.with_totals(
        [totals], map_totals_to_words, "totals array<long>", carry=True
    )
    return result_df.collect(), totals.n_distinct


@pytest.mark.parametrize("most_partners", [gram_counts.MOST_PARTNERS, 1])
def test_per_word_bigram_totals_match_reference(
    small_blocks, monkeypatch, most_partners
):
    monkeypatch.setattr(gram_counts, "MOST_PARTNERS", most_partners)
    records = [
        (n, f"{generate_prose(n % 70, 60)} " + "so often " * 9) for n in range(100)
    ] + make_edge_case_records()
    actual, n_distinct = compute_bigram_totals(
        Corpus.of(documents(small_blocks, records), "doc_id")
    )
    doc_tokens = [(doc_id, words(lower(text))) for doc_id, text in records]
    doc_bigrams = [
        (doc_id, list(zip([None, *tokens], tokens))) for doc_id, tokens in doc_tokens
    ]
    counts = Counter(bigram for _, bigrams in doc_bigrams for bigram in bigrams)
    assert_same_multiset(
        actual,
        [
            (doc_id, [counts[bigram] for bigram in bigrams])
            for doc_id, bigrams in doc_bigrams
        ],
    )
    assert n_distinct == len(counts)


def test_relays_reduce_bucket_skew_for_hot_bigram(small_blocks, monkeypatch):
    original_answered = gram_counts._answered
    max_bucket_sizes = []

    def answered_spy(requests, n_buckets):
        max_bucket_sizes.append(
            requests.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return original_answered(requests, n_buckets)

    monkeypatch.setattr(gram_counts, "_answered", answered_spy)
    corpus = Corpus.of(
        documents(small_blocks, [(n, "again " * 150) for n in range(400)]), "doc_id"
    )
    direct_totals, _ = compute_bigram_totals(corpus)
    monkeypatch.setattr(gram_counts, "MOST_PARTNERS", 100)
    assert_same_multiset(compute_bigram_totals(corpus)[0], direct_totals)
    assert max_bucket_sizes[0] == 400 and max_bucket_sizes[1] <= 50


def test_relays_handle_corpus_without_words(spark, monkeypatch):
    monkeypatch.setattr(gram_counts, "MOST_PARTNERS", 1)
    assert compute_bigram_totals(
        Corpus.of(documents(spark, [(1, None)]), "doc_id")
    ) == ([(1, [])], 0)


def test_limits_arrow_batch_size_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(1200, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    original_conf = spark.conf.getAll
    with gram_counts.lean_scratch(spark):
        sizes = [
            row.n_bytes
            for row in texts_df.mapInArrow(get_batch_sizes, "n_bytes long").collect()
        ]
    assert sum(sizes) >= 12_000_000 and max(sizes) < 4_100_000
    assert spark.conf.getAll == original_conf
