"""Quality classifier using gradient-boosted trees over per-document text statistics.

    features_df = stage(with_statistics(docs).select("doc_id", "statistics"))
    scored_df = with_quality_score(features_df, fit_quality_model(features_df, labels))

Texts are read once, and their statistics are the model's only features.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.llm.boosting import BoostingParams, Forest, fit_forest
from peerfence.llm.gram_counts import ngram_keys
from peerfence.llm.quality_rules import STOP_WORDS
from peerfence.llm.training import labelled_sample
from peerfence.llm.words import NON_SPACE, Words, run_sums, mix64, with_text_results

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>{}[]=_~^\\/@+",
    "non_ascii": bytes(range(128, 256)),
}
_LINE_STATISTICS = (
    "n_lines",
    "dup_line_share",
    "sentence_line_share",
    "short_line_share",
)
_SHORT_LINE_BYTES = 30
_ROW_BYTES = 1000


def _byte_shares(words: Words) -> dict[str, np.ndarray]:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values(), start=1):
        class_lookup[list(byte_values)] = class_id
    sizes = np.diff(words.text_offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_ids = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bin_ids += np.frombuffer(words.buffer.translate(class_lookup.tobytes()), np.uint8)
    counts = np.bincount(bin_ids, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return {
        f"{name}_share": count / sizes
        for name, count in zip(_BYTE_CLASSES, counts.T[1:])
    }


def _term_frequencies(words: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, key) pair."""
    pairs = words.text_of_words() << 40 | (mix64(keys) >> np.uint64(24)).astype(
        np.int64
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 40, counts


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    indices, vocabulary = words.encode()
    stop_words = {word.encode() for word in STOP_WORDS}
    is_stop_word = np.fromiter(
        map(stop_words.__contains__, vocabulary), bool, len(vocabulary)
    )
    lengths = words.ends - words.starts
    n_texts = len(words.counts)
    totals = {
        "mean_word_bytes": run_sums(lengths, words.word_offsets),
        "single_byte_word_share": run_sums(lengths == 1, words.word_offsets),
        "long_word_share": run_sums(lengths > 20, words.word_offsets),
        "stop_word_share": run_sums(is_stop_word[indices], words.word_offsets),
        "top_word_share": np.zeros(n_texts, np.int64),
    }
    tokens = indices.astype(np.uint64)
    text_ids, counts = _term_frequencies(words, tokens)
    np.maximum.at(totals["top_word_share"], text_ids, counts)
    totals["distinct_word_share"] = np.bincount(text_ids, minlength=n_texts)
    for n in (2, 4):
        text_ids, counts = _term_frequencies(
            words, ngram_keys(tokens, words.word_offsets, n)
        )
        totals[f"repeated_{n}_gram_share"] = np.bincount(text_ids, counts - 1, n_texts)
    per_word = {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
    return {"n_words": words.counts, **per_word}


def _line_statistics(text: bytes) -> tuple[float, ...]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    counts = (
        len(lines) - len(set(lines)),
        sum(line[-1] in b'.?"' for line in lines),
        sum(len(line) < _SHORT_LINE_BYTES for line in lines),
    )
    return len(lines), *(count / max(len(lines), 1) for count in counts)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word, repetition and line statistics for each text, keyed by name."""
    words = Words.split(texts, NON_SPACE)
    bounds = words.text_offsets.tolist()
    rows = [
        _line_statistics(words.buffer[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    line_stats = dict(
        zip(_LINE_STATISTICS, np.reshape(rows, (-1, len(_LINE_STATISTICS))).T)
    )
    return _byte_shares(words) | _word_statistics(words) | line_stats


STATISTICS = tuple(text_statistics(pa.array([""])))


def _feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    return np.column_stack([statistics.field(name).to_numpy() for name in STATISTICS])


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` struct column with the `STATISTICS` of the full, untruncated text.

    All values are 0 for null or empty text. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through, but an existing
    `statistics` column is replaced.
    """

    def compute_statistics(texts: pa.Array) -> dict:
        return {"statistics": pa.record_batch(text_statistics(texts)).to_struct_array()}

    fields = ",".join(f"{name}:double" for name in STATISTICS)
    return with_text_results(docs, f"statistics struct<{fields}>", compute_statistics)


def fit_quality_model(
    df: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees to the `statistics` of at most `max_rows` labelled documents.

    `labels` has columns `(doc_id, label)`, where 1 means high quality. Null, duplicate and
    conflicting labels are handled as in `labelled_sample`. Without labels every score is 0.5; with
    only one class, scores are biased towards it.
    """
    sample = labelled_sample(
        df, labels, F.col("statistics"), max_rows, max_rows * _ROW_BYTES
    )
    return fit_forest(
        _feature_matrix(sample.values), sample.labels, sample.weights, params
    )


def with_quality_score(df: DataFrame, model: Forest) -> DataFrame:
    """Add or replace `score`, the probability of label 1. Equal statistics get equal scores."""

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_feature_matrix(statistics)))

    return df.withColumn("score", F.arrow_udf(score, "double")("statistics"))
