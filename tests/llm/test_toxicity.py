"""Tests for forward-backward against brute-force enumeration, and for the CRF on held-out texts."""

import random
from itertools import product

import numpy as np
import pytest

from peerfence.llm.crf import forward_backward, forward_odds
from peerfence.llm.toxicity import fit_from_labels, fit_from_spans, with_toxicity
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_prose,
    assert_same_multiset,
)

# The insults are made up for the test.
INSULTS = ["grobnik", "Snarfle", "blïght", "WURZEL", "gnashpot"]


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(0).normal(0, 2, 9)
    has_previous = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ scores + 1.3 * pairs.sum(axis=1))
    marginals, pair_marginals = forward_backward(scores, has_previous, 1.3)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())


@pytest.mark.parametrize("length", [0, 1, 33, 20_001])
def test_segmented_forward_odds_match_sequential_pass(length):
    rng = np.random.default_rng(length)
    emissions, couplings = np.exp(rng.uniform([[-30], [-9]], [[30], [9]], (2, length)))
    odds = [0.0]
    for emission, coupling in zip(emissions, couplings):
        odds.append(emission * (1 + coupling * odds[-1]) / (1 + odds[-1]))
    assert np.allclose(forward_odds(emissions, couplings), odds[1:], rtol=1e-9, atol=0)


def example(seed, n_words=25):
    """Generate a text and its toxic spans. Every fourth seed gives three spans of insults."""
    rng = random.Random(seed)
    text = "\U0001f332 "
    spans = []
    for part in range(3):
        text += generate_prose(f"{seed} {part}", n_words) + " "
        if seed % 4 == 0:
            toxic_text = ", ".join(rng.choices(INSULTS, k=rng.randint(1, 2)))
            spans.append((len(text), len(text) + len(toxic_text)))
            text += toxic_text + "! "
    return text, spans


@pytest.mark.parametrize("labelled", ["documents", "spans"])
def test_predicts_labels_and_spans_for_held_out_texts(spark, labelled):
    schema = "doc_id long, text string, spans array<struct<start:long,end:long>>"
    train_records = [(n, *example(n)) for n in range(240)] + [
        (900, None, None),
        (901, "", [None]),
    ]
    train_df = make_df(spark, schema, train_records)
    if labelled == "spans":
        model = fit_from_spans(train_df)
    else:
        model = fit_from_labels(
            train_df, train_df.selectExpr("doc_id", "size(spans) = 3 AS label")
        )
    held_out = {n: example(n) for n in range(240, 340)} | {341: example(341, 20_000)}
    records = [
        (n, text) for n, (text, _) in held_out.items()
    ] + make_edge_case_records()
    scored_rows = with_toxicity(
        documents(spark, records, "score", "spans", "label"), model
    ).collect()
    assert_same_multiset([(row.doc_id, row.text) for row in scored_rows], records)
    for row in scored_rows:
        expected_spans = held_out.get(row.doc_id, ("", []))[1]
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == bool(expected_spans)
        assert list(map(tuple, row.spans)) == expected_spans and row.label == "own"


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs_df = documents(spark, [(1, "grobnik"), (2, None)])
    for labels in ([], [(1, 0), (2, 0)]):
        model = fit_from_labels(
            docs_df, make_df(spark, "doc_id long, label int", labels)
        )
        assert [
            (r.score, r.spans) for r in with_toxicity(docs_df, model).collect()
        ] == [(0, [])] * 2
    assert with_toxicity(documents(spark, []), model).collect() == []
