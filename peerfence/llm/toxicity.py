"""Toxicity detection with a conditional random field (CRF), whose marginals give scores and spans.

The CRF is trained on word-level tags. `fit_from_spans` derives them from annotated spans, while
`fit_from_labels` infers them from document-level labels (weak supervision).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.llm.columns import coalesce_text
from peerfence.llm.crf import WORD_AND_STEM_LENGTHS, Chain, Tagger, fit_tagger
from peerfence.llm.gram_counts import ngram_keys
from peerfence.llm.training import Calibration, Sample, labelled_sample
from peerfence.llm.words import (
    ALPHANUMERIC,
    Words,
    chunk_slices,
    run_sums,
    mix64,
    with_text_results,
)

_BATCH_BYTES = 2**16
# Cue selection thresholds: minimum toxic document count, odds of toxicity, and odds ratio.
_MIN_DOCUMENTS = 3
_MIN_ODDS = 0.3
_MIN_ODDS_RATIO = 10
_MAX_CLEAN_SHARE = 0.03
# Number of tagged words at which a document's label is considered explained.
_EXPLAINING_WORDS = 3


@dataclass(frozen=True)
class _Batch:
    """Consecutive `rows` of a sample, with `offsets` delimiting the words of each row."""

    rows: slice
    chain: Chain
    offsets: np.ndarray

    def row_of_words(self) -> np.ndarray:
        return np.repeat(
            np.arange(self.rows.start, self.rows.stop), np.diff(self.offsets)
        )

    def cues(self, feature: int) -> np.ndarray:
        """Return the distinct (row, slot) pairs of `feature`, packed as `row << 32 | slot`."""
        pairs = np.sort(
            self.row_of_words() << 32 | self.chain.slots[feature, self.chain.types]
        )
        return pairs[np.diff(pairs, prepend=-1) > 0]


def _batches(texts: pa.Array) -> Iterator[tuple[_Batch, Words]]:
    for rows in chunk_slices(texts, min(_BATCH_BYTES, texts.nbytes // 32 + 1)):
        words = Words.split(texts[rows], ALPHANUMERIC, lower=True)
        yield _Batch(rows, Chain.of(words), words.word_offsets), words


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's expected toxic word count and rate per 100 words, both log-scaled.

    Marginals are squared so that low probabilities do not accumulate over a long text.
    """
    expected = run_sums(marginals**2, offsets)
    return np.log1p(
        np.column_stack([expected, 100 * expected / np.maximum(np.diff(offsets), 100)])
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration that maps a text's marginals to a toxicity probability."""

    tagger: Tagger
    calibration: Calibration


def _fit(
    sample: Sample, batches: Sequence[_Batch], tags: Sequence[np.ndarray]
) -> ToxicityModel:
    tagger = fit_tagger(
        [(batch.chain, batch_tags) for batch, batch_tags in zip(batches, tags)]
    )
    if not sample.labels.any():
        return ToxicityModel(tagger, Calibration(np.zeros(2), -np.inf))
    features = np.vstack(
        [_calibration_features(tagger.marginals(b.chain), b.offsets) for b in batches]
    )
    return ToxicityModel(
        tagger, Calibration.fit(features, sample.labels, sample.weights)
    )


def _near_duplicate_weights(batches: Sequence[_Batch], n_rows: int) -> np.ndarray:
    """Weight each text by the inverse count of its MinHash, so that near-duplicates count once."""
    minhashes = np.full(n_rows, np.iinfo(np.uint64).max)
    for batch in batches:
        words = batch.chain.slots[0, batch.chain.types].astype(np.uint64)
        np.minimum.at(
            minhashes, batch.row_of_words(), mix64(ngram_keys(words, batch.offsets, 3))
        )
    _, inverse, counts = np.unique(minhashes, return_inverse=True, return_counts=True)
    return 1 / counts[inverse]


def _select_significant_cues(
    pairs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the cues that are significantly associated with toxic rows.

    `pairs` holds distinct `row << 32 | cue` values. A cue must be rare in clean rows, and its
    likelihood ratio against the toxic base rate must exceed the number of cues tested.
    """
    row, cue = pairs >> 32, pairs & (2**32 - 1)
    toxic, clean = (np.bincount(cue, (weights * (labels == k))[row]) for k in (1, 0))
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    n_tests = np.count_nonzero(toxic + clean >= _MIN_DOCUMENTS)
    is_rare = clean <= _MAX_CLEAN_SHARE * weights[labels == 0].sum()
    candidates = np.flatnonzero(
        is_rare & (toxic >= _MIN_DOCUMENTS) & (toxic >= _MIN_ODDS * clean)
    )
    toxic = toxic[candidates]
    clean = clean[candidates] + 1e-9
    precision = toxic / (toxic + clean)
    log_ratio = toxic * np.log(precision / prior) + clean * np.log(
        (1 - precision) / (1 - prior)
    )
    meets_odds_ratio = toxic / prior >= _MIN_ODDS_RATIO * clean / (1 - prior)
    return candidates[meets_odds_ratio & (log_ratio >= np.log(n_tests + 1))]


def _infer_tags(batches: Sequence[_Batch], labels: np.ndarray) -> list[np.ndarray]:
    """Tag significant words in toxic texts, then significant stems in those still unexplained."""
    tags = [np.zeros(len(batch.chain.types), bool) for batch in batches]
    weights = _near_duplicate_weights(batches, len(labels))
    for feature in WORD_AND_STEM_LENGTHS if batches else ():
        pairs = np.concatenate([batch.cues(feature) for batch in batches])
        lexicon = _select_significant_cues(pairs, labels, weights)
        for batch, batch_tags in zip(batches, tags):
            rows = batch.row_of_words()
            in_lexicon = np.isin(batch.chain.slots[feature], lexicon)[batch.chain.types]
            batch_tags |= in_lexicon & (labels[rows] == 1)
            weights[
                np.bincount(rows[batch_tags], minlength=len(weights))
                >= _EXPLAINING_WORDS
            ] = 0
    return tags


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 12_000_000,
) -> ToxicityModel:
    """Fit a model on at most `max_rows` labelled documents, totalling at most `max_bytes`.

    `labels` has `(doc_id, label)`, where 1 is toxic. Null, duplicate and conflicting labels are
    handled as in `labelled_sample`. With no toxic examples, the model scores every text 0.
    """
    sample = labelled_sample(docs, labels, coalesce_text(), max_rows, max_bytes)
    batches = [batch for batch, _ in _batches(sample.values)]
    return _fit(sample, batches, _infer_tags(batches, sample.labels))


def _tags_from_spans(words: Words, span_lists: list) -> np.ndarray:
    tags = np.zeros(len(words.starts), bool)
    starts = words.code_points(words.starts)
    ends = words.code_points(words.ends)
    for first, end, spans in zip(
        words.word_offsets, words.word_offsets[1:], span_lists
    ):
        for span in spans:
            tags[first:end] |= (starts[first:end] < span["end"]) & (
                ends[first:end] > span["start"]
            )
    return tags


def fit_from_spans(
    annotated: DataFrame, max_rows: int = 8_000, max_bytes: int = 12_000_000
) -> ToxicityModel:
    """Fit a model on a sample of `(doc_id, text, spans)` rows, limited as in `fit_from_labels`.

    `spans` holds the toxic `(start, end)` ranges in code points. A text with no spans is clean.
    """
    spans = F.expr("coalesce(filter(spans, span -> span.start < span.end), array())")
    labels = annotated.select("doc_id", (F.size(spans) > 0).cast("int").alias("label"))
    value = F.struct(coalesce_text().alias("text"), spans.alias("spans"))
    sample = labelled_sample(annotated, labels, value, max_rows, max_bytes)
    batches, tags = [], []
    for batch, words in _batches(sample.values.field("text")):
        batches.append(batch)
        tags.append(
            _tags_from_spans(
                words, sample.values.field("spans")[batch.rows].to_pylist()
            )
        )
    return _fit(sample, batches, tags)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that a text is toxic), `n_toxic_words` and `spans`.

    Words are runs of ASCII letters, digits and non-ASCII characters. A word is toxic if its
    marginal is at least 0.5. `spans` holds the runs of toxic words as `(start, end)` in code
    points, end exclusive. Scoring takes a single scan, and the model has a fixed size of 16 MB.

    Null and empty texts get the baseline score, and long texts are not truncated. Rows are scored
    independently, so duplicates get equal scores and empty input gives empty output. Other columns
    pass through unchanged, including nulls, unless an output column of the same name replaces them.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model.tagger))
    calibration = model.calibration

    def score_texts(texts: pa.Array) -> dict:
        words = Words.split(texts, ALPHANUMERIC, lower=True)
        marginals = Tagger(**broadcast_params.value).marginals(Chain.of(words))
        return {
            "score": calibration(
                _calibration_features(marginals, words.word_offsets)
            ).round(12),
            "n_toxic_words": run_sums(marginals >= 0.5, words.word_offsets),
            "spans": words.marked_spans(marginals >= 0.5),
        }

    schema_ddl = (
        "score double, n_toxic_words long, spans array<struct<start:long,end:long>>"
    )
    return with_text_results(docs, schema_ddl, score_texts)
