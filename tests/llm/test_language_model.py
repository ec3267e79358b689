"""Test the distributed n-gram language model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerfence.llm.language_model import mixture_weights, score_by_language_model
from peerfence.staging import TASK_ROWS_SETTING
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, lower, make_edge_case_records, words


def grams(text):
    padded = [0, 0, *words(lower(text)), 1]
    return [
        [tuple(padded[i - n : i + 1]) for n in range(3)] for i in range(2, len(padded))
    ]


def count(texts):
    ngrams = [
        gram for text in texts for token_grams in grams(text) for gram in token_grams
    ]
    return Counter(ngrams), Counter(gram[:-1] for gram in ngrams)


def events(text, counts, excluded_texts):
    """Yield each token's bucket and probability estimates, omitting counts from `excluded_texts`."""
    (ngram_counts, context_counts), (excluded_ngrams, excluded_contexts) = (
        counts,
        count(excluded_texts),
    )
    uniform_prob = 1 / (sum(len(gram) == 1 for gram in ngram_counts) + 1)
    for token_grams in grams(text):
        bucket, estimates = 0, [uniform_prob]
        for n, gram in enumerate(token_grams, start=1):
            context_count = context_counts[gram[:-1]] - excluded_contexts[gram[:-1]]
            estimates.append(
                (ngram_counts[gram] - excluded_ngrams[gram]) / max(context_count, 1)
            )
            if context_count:
                bucket = 64 * n + (context_count.bit_length() - 1) * (n > 1)
        yield bucket, estimates


def generate_markov_text(seed):
    """Generate text where each word is derived from the previous two with probability 0.8."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(60):
        use_context = rng.random() < 0.8
        word_ids.append(sum(word_ids[-2:]) % 13 if use_context else rng.randrange(13))
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("task_rows", [250_000, 200])
def test_scores_and_weights_match_reference(spark, task_rows):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, task_rows)
    records = [
        (n, generate_markov_text(n)) for n in range(150)
    ] + make_edge_case_records()
    docs_df = documents(session, records, "held_out", "score", "block", "n_words")
    model = score_by_language_model(docs_df, F.col("doc_id") % 4 == 1)

    def is_held_out(doc_id):
        return doc_id is not None and doc_id > 0 and doc_id % 4 == 1

    training_texts = [text for doc_id, text in records if not is_held_out(doc_id)]
    ngram_counts, context_counts = counts = count(training_texts)
    n_types = sum(len(gram) == 1 for gram in ngram_counts)
    assert (model.size.n_tokens, model.size.n_types) == (context_counts[()], n_types)

    def score(token_events, weights=model.weights):
        return sum(
            math.log10(weights[bucket] @ estimates)
            for bucket, estimates in token_events
        )

    def build_expected_row(doc_id, text):
        unigram_counts = [ngram_counts[token_grams[0]] for token_grams in grams(text)]
        base_score = sum(
            math.log10((c + 1) / (context_counts[()] + n_types + 1))
            for c in unigram_counts
        )
        leave_one_out_texts = [] if is_held_out(doc_id) else [text]
        scores = (
            score(events(text, counts, excluded))
            for excluded in ([], leave_one_out_texts)
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(unigram_counts),
            sum(c > 0 for c in unigram_counts),
            base_score,
            *scores,
        )

    assert_same_rows(
        model.scores.drop("perplexity").collect(),
        [build_expected_row(*r) for r in records],
    )

    leave_one_out_events = [
        event for text in training_texts for event in events(text, counts, [text])
    ]
    buckets, estimates = map(np.array, zip(*leave_one_out_events))
    unpooled_weights = mixture_weights(buckets, np.ones(len(buckets)), estimates)
    assert score(leave_one_out_events) == pytest.approx(
        score(leave_one_out_events, unpooled_weights), rel=2e-3
    )
    assert np.allclose(model.weights.sum(axis=1), 1)


def test_ordered_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark):
    shuffled_words = words(generate_markov_text("new"))
    random.Random(0).shuffle(shuffled_words)
    records = [(n, generate_markov_text(n)) for n in range(100)]
    records += [(-1, generate_markov_text("new")), (-2, " ".join(shuffled_words))]
    scores_df = score_by_language_model(
        documents(spark, records), F.col("doc_id") < 0
    ).scores
    shuffled_row, ordered_row = scores_df.filter("held_out").sort("doc_id").collect()
    assert shuffled_row.base_score == pytest.approx(ordered_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 1.5 * ordered_row.score


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[0.5, 0.9], [0.5, 0.1]])
    weights = mixture_weights(
        np.array([64, 64]), 1e7 * estimates @ [0.25, 0.75], estimates
    )
    assert weights[64] == pytest.approx([0.25, 0.75], abs=1e-3)


def test_handles_empty_training_set(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    scores_df = score_by_language_model(docs_df, F.lit(True), order=2).scores
    assert sorted(scores_df.select("n_tokens", "n_known", "score").collect()) == [
        (1, 0, 0),
        (3, 0, 0),
    ]
    assert (
        score_by_language_model(
            docs_df.limit(0), F.lit(False), order=1
        ).scores.collect()
        == []
    )
