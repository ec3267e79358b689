"""Tests for secret patterns against reference regexes, and for the CNN on held-out findings.

Every credential in this file is made up for the tests.
"""

import random
import re
import string

import numpy as np
import pytest

from peerfence.llm.char_cnn import gradients, init_network, logits
from peerfence.llm.secret_scan import fit_secret_model, recall_threshold, with_secrets
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_prose,
    assert_same_multiset,
)

FINDING_SCHEMA = "text string, start int, end int, label int"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_matches(text):
    text = text or ""
    spans_by_kind = {
        "assign": [
            m.span(2)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.A | re.I)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    matches = [(*span, kind) for kind, spans in spans_by_kind.items() for span in spans]
    return sorted(matches, key=lambda span: span[0])


def finding(n):
    """Generate a labelled finding: a random string that is secret or benign based only on the preceding words."""
    rng = random.Random(n)
    length = rng.choice([9, 12, 16, 24, 40, 130])
    value = "7" + "".join(rng.choices(string.ascii_letters + string.digits, k=length))
    prefixes = ["Bearer ", "login with "] if n % 2 else ["build ", "checksum is "]
    left_context = f"{generate_prose(n, 8)} {rng.choice(prefixes)}"
    return (
        f"{left_context}{value} {generate_prose(-n, 8)}",
        len(left_context),
        len(left_context) + len(value),
        n % 2,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_findings = [
        (None, 0, 3, 1),
        ("abc", 2, 9, 1),
        ("abc", None, 2, 0),
        ("abc", 0, 2, None),
    ]
    return fit_secret_model(
        make_df(spark, FINDING_SCHEMA, [*map(finding, range(3000)), *invalid_findings])
    )


def test_pattern_matches_are_unaffected_by_model_detections(spark, model):
    texts = [
        f'é\U0001f332 Token = "{"a1" * 12}" and API_KEY\':  x.y/z= APIkey=12345',
        f"AKIA{'X' * 15} xAKIAAKIA{'9' * 30}f {'f' * 23} {'F' * 30}",
        "token=token=abcdef secret=token: abcdefg toKen=abcdefg passwd\n=abcdefg",
        f"{generate_prose(1, 30_000)} password:{'0' * 5000}",
    ]
    records = list(enumerate(texts)) + make_edge_case_records()
    scanned_rows = with_secrets(
        documents(spark, records, "secrets", "record"), model
    ).collect()
    assert_same_multiset(
        [
            (r.doc_id, r.record, [s[:3] for s in r.secrets if s.kind != "model"])
            for r in scanned_rows
        ],
        [(doc_id, "own", reference_matches(text)) for doc_id, text in records],
    )


def test_model_detects_held_out_secrets_from_context(spark, model):
    held_out = {n: finding(n) for n in range(5000, 5400)}
    docs_df = documents(spark, [(n, text) for n, (text, *_) in held_out.items()])
    detected_by_label = {0: [], 1: []}
    for row in with_secrets(docs_df, model).collect():
        _, start, end, label = held_out[row.doc_id]
        detected_by_label[label].append(
            (start, end, "model") in [secret[:3] for secret in row.secrets]
        )
    assert (
        np.mean(detected_by_label[1]) >= 0.98 and np.mean(detected_by_label[0]) <= 0.02
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = {name: w.astype(float) for name, w in init_network(20, rng).items()}
    inputs = rng.integers(20, size=(6, 14))
    labels = rng.integers(2, size=6)

    def compute_loss(name, delta):
        scores = logits(network | {name: network[name] + delta}, inputs)
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for name, gradient in gradients(network, inputs, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_threshold_meets_target_recall_at_requested_confidence():
    rng = np.random.default_rng(0)
    thresholds = np.array(
        [recall_threshold(rng.random(400), 0.9, 0.95) for _ in range(500)]
    )
    assert np.mean(thresholds <= 0.1) >= 0.93 and thresholds.mean() > 0.07
    assert recall_threshold(np.ones(10), 0.9, 0.95) == 0


def test_handles_empty_tables_and_missing_model(spark, model):
    assert fit_secret_model(make_df(spark, FINDING_SCHEMA, [])) is None
    assert with_secrets(documents(spark, []), model).collect() == []
    pattern_only_df = with_secrets(documents(spark, [(1, "secret=abcdef")]), None)
    assert pattern_only_df.first().secrets == [(7, 13, "assign", None)]
