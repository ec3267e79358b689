"""Detect credentials in text using regex patterns and a character-level CNN.

A *candidate* is any token of key-like characters that is not an ordinary word. The network scores
each candidate in context and reports those whose calibrated probability meets a threshold tuned for
recall. It can add findings but never removes a pattern match.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.llm.char_cnn import Network, fit_network, logits
from peerfence.llm.training import Calibration, labelled_sample
from peerfence.llm.words import Words, concat_ranges, with_text_results
from peerfence.staging import stage, staging_scope

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MODEL_KIND = "model"
KINDS = (*PATTERNS, MODEL_KIND)

_KEY_BYTES = bytes(bytes([byte]).isalnum() or byte in b"+/_.-" for byte in range(256))
_MIN_CANDIDATE_LENGTH = 8
_CANDIDATE_BATCH_SIZE = 256
# Shorter candidates are mostly passwords and harder to classify, so they use a separate threshold.
_LONG_CANDIDATE_LENGTH = 20
# Sizes in bytes of a window's leading context, its candidate chunk, and the whole window.
_LEAD, _PART, _WINDOW = 24, 48, 80
# Padding is 0 and all non-ASCII bytes are 128. Symbols inside the candidate are offset by this.
_INSIDE = 129


def _find_candidates(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return spans of long tokens with a digit or two inner capitals, minus a trailing period."""
    data = tokens.data
    digits = np.flatnonzero(data - np.uint8(ord("0")) < 10)
    capitals = np.flatnonzero(data - np.uint8(ord("A")) < 26)
    inner_caps = capitals[data[capitals - 1] - np.uint8(ord("a")) < 26]
    token_ids = np.searchsorted(
        tokens.ends, np.concatenate([digits, digits, inner_caps]), "right"
    )
    selected = np.flatnonzero(np.bincount(token_ids) >= 2)
    starts = tokens.starts[selected]
    ends = tokens.ends[selected]
    ends -= data[ends - 1] == ord(".")
    long_enough = ends - starts >= _MIN_CANDIDATE_LENGTH
    return starts[long_enough], ends[long_enough]


def _candidate_windows(
    tokens: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return encoded windows that fully cover every candidate, and their candidate indices."""
    n_chunks = (ends - starts + _PART - 1) // _PART
    candidate_ids = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_ids = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    starts, ends, text_ids = (
        a[candidate_ids, None] for a in (starts, ends, tokens.text_at(starts))
    )
    pos = starts + _PART * chunk_ids[:, None] - _LEAD + np.arange(_WINDOW)
    in_text = (tokens.text_offsets[text_ids] <= pos) & (
        pos < tokens.text_offsets[text_ids + 1] - 1
    )
    symbols = np.minimum(tokens.data.take(pos, mode="clip"), _INSIDE - 1) * in_text
    return symbols + np.int16(_INSIDE) * ((starts <= pos) & (pos < ends)), candidate_ids


def _raw_scores(
    network: Network, windows: np.ndarray, candidate_ids: np.ndarray
) -> np.ndarray:
    """Return each candidate's first-window logit, which covers leading context, and mean logit."""
    scores = logits(network, windows)
    counts = np.bincount(candidate_ids)
    return np.column_stack(
        [scores[counts.cumsum() - counts], np.bincount(candidate_ids, scores) / counts]
    )


def recall_threshold(
    positive_scores: np.ndarray, recall: float, confidence: float
) -> float:
    """Return the highest threshold with true recall of at least `recall` at the given `confidence`.

    The threshold is an order statistic of the held-out positive scores, selected using the binomial
    tail (Tong et al., 2018). If there are too few scores to reach that confidence, the result is 0,
    so every candidate is reported.
    """
    n = len(positive_scores)
    tail_prob = 0.0
    threshold = 0.0
    for k, score in enumerate(np.sort(positive_scores)):
        log_n_choose_k = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        )
        tail_prob += math.exp(
            log_n_choose_k + k * math.log(1 - recall) + (n - k) * math.log(recall)
        )
        if tail_prob > 1 - confidence:
            break
        threshold = float(score)
    return threshold


@dataclass(frozen=True)
class SecretModel:
    """A trained network, its calibration, and probability thresholds for short/long candidates."""

    network: Network
    calibration: Calibration
    thresholds: tuple[float, float]

    def findings(self, tokens: Words) -> list[tuple[int, int, float]]:
        """Return the byte range and probability of each candidate that meets its threshold."""
        starts, ends = _find_candidates(tokens)
        probs = np.zeros(len(starts))
        for batch_start in range(0, len(starts), _CANDIDATE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CANDIDATE_BATCH_SIZE)
            windows = _candidate_windows(tokens, starts[batch], ends[batch])
            probs[batch] = self.calibration(_raw_scores(self.network, *windows))
        short, long = self.thresholds
        is_secret = probs >= np.where(
            ends - starts < _LONG_CANDIDATE_LENGTH, short, long
        )
        return list(
            zip(*(values[is_secret].tolist() for values in (starts, ends, probs)))
        )


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    confidence: float = 0.95,
    max_rows: int = 20_000,
    max_bytes: int = 8_000_000,
) -> SecretModel | None:
    """Fit a model to at most `max_rows` reviewed findings, capped at `max_bytes` including context.

    Each finding is `(text, start, end, label)`, with offsets in code points and label 1 for a real
    secret. One third is held out from training to calibrate the network and select thresholds that
    achieve `recall`. Thresholds are capped at 0.5. Findings with nulls or out-of-bounds ranges are
    dropped, and duplicates count once. Returns None unless both classes are present.
    """
    if not (0 < recall < 1 and 0 < confidence < 1):
        raise ValueError("Recall and confidence must lie between 0 and 1.")
    snippets = findings.filter(
        "0 <= start AND start < end AND end <= length(text)"
    ).selectExpr(
        "label",
        f"""struct(right(left(text, start), {_LEAD}) AS before,
                   substr(text, start + 1, end - start) AS found,
                   substr(text, end + 1, {_WINDOW}) AS after) AS snippet""",
    )
    with staging_scope(findings.sparkSession):
        snippets = stage(snippets.withColumn("doc_id", F.xxhash64("snippet")))
        sample = labelled_sample(
            snippets, snippets, F.col("snippet"), max_rows, max_bytes
        )
    if len(np.unique(sample.labels)) < 2:
        return None
    before, matched, after = sample.values.flatten()
    starts, lengths = (pc.binary_length(part).to_numpy() for part in (before, matched))
    tokens = Words.split(
        pc.binary_join_element_wise(before, matched, after, ""), _KEY_BYTES
    )
    starts = starts + tokens.text_offsets[:-1]
    windows, candidate_ids = _candidate_windows(tokens, starts, starts + lengths)

    held_out = np.arange(len(starts)) % 3 == 2
    is_train = ~held_out[candidate_ids]
    network = fit_network(
        windows[is_train], sample.labels[candidate_ids[is_train]], 2 * _INSIDE
    )
    scores = _raw_scores(network, windows, candidate_ids)[held_out]
    labels = sample.labels[held_out]
    calibration = Calibration.fit(scores, labels, sample.weights[held_out])
    probs = calibration(scores)
    is_long = lengths[held_out] >= _LONG_CANDIDATE_LENGTH
    short, long = (
        min(
            0.5,
            recall_threshold(probs[(labels == 1) & length_mask], recall, confidence),
        )
        for length_mask in (~is_long, is_long)
    )
    return SecretModel(network, calibration, (short, long))


def _pattern_matches(
    texts: pa.Array, tokens: Words, whole_matches: bool
) -> list[tuple[int, int, int, None]]:
    """Return `(start, kind, end, None)` matches with byte offsets. Arrow prefilters the texts."""
    matches = []
    contents = texts.cast(pa.large_binary())
    for kind, (pattern, group, min_len) in enumerate(PATTERNS.values()):
        compiled = re.compile(pattern.encode())
        for text_id in pc.indices_nonzero(
            pc.match_substring_regex(contents, pattern)
        ).to_pylist():
            hits = compiled.finditer(
                tokens.buffer, *tokens.text_offsets[text_id : text_id + 2]
            )
            spans = (
                m.span(0 if whole_matches else group)
                for m in hits
                if len(m[group]) >= min_len
            )
            matches += [(start, kind, end, None) for start, end in spans]
    return matches


def _scan(model: SecretModel | None, texts: pa.Array, whole_matches: bool) -> dict:
    tokens = Words.split(texts, _KEY_BYTES)
    spans = _pattern_matches(texts, tokens, whole_matches)
    covered = np.zeros(len(tokens.buffer), bool)
    for start, _, end, _ in spans:
        covered[start:end] = True
    for start, end, prob in model.findings(tokens) if model else ():
        if not covered[start:end].all():
            spans.append((start, KINDS.index(MODEL_KIND), end, prob))
    spans.sort()
    starts, kinds, ends = (
        np.array([span[:3] for span in spans], np.int64).reshape(-1, 3).T
    )
    probs = pa.array([span[3] for span in spans], pa.float64())
    kind_names = pa.array(KINDS).take(kinds)
    return {
        "secrets": tokens.span_lists(starts, ends, kind=kind_names, probability=probs)
    }


def with_secrets(
    docs: DataFrame, model: SecretModel | None, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` array of `(start, end, kind, probability)`, ordered by start, then `KINDS`.

    Offsets are in code points, end exclusive. Each of the `PATTERNS` contributes its leftmost
    non-overlapping matches, excluding those that are too short, with a null probability. If given,
    `model` adds findings that those matches do not fully cover. The job runs in a single scan.

    An assignment's span covers only its value, ready for masking. With `whole_matches` it starts at
    the keyword instead. In both cases the minimum length applies to the value.

    Null or empty text has no secrets, and texts and candidates are never truncated. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Other
    columns pass through, including nulls, but an existing `secrets` column is replaced.
    """
    schema = "secrets array<struct<start:long,end:long,kind:string,probability:double>>"
    return with_text_results(
        docs, schema, lambda texts: _scan(model, texts, whole_matches)
    )
