"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
each order. Mixture weights are bucketed by the length of the longest context seen in training and
the log2 of its count. They are fitted by expectation-maximisation on leave-one-out counts: each
training document is removed from the counts in turn and predicted from all the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.llm.gram_counts import Block, Corpus, ngram_keys, lean_scratch, previous
from peerfence.llm.words import hash_words, run_sums
from peerfence.staging import save_table, new_scratch_path

# Words are never empty, so the hash of the empty string is free to use as the end token.
_END_TOKEN = hash_words([b""])[0]
# Counts are 64-bit integers, so counts and their ratios span this many powers of two.
_OCTAVES = 64
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, deleted_score double"
)


@dataclass(frozen=True)
class TrainingSize:
    """Number of documents, tokens and distinct tokens in the training data."""

    n_docs: int
    n_tokens: int
    n_types: int


class _Tokens:
    """The words of a block, with an end token appended to each document."""

    def __init__(self, block: Block) -> None:
        self.hashes = np.insert(block.words, block.offsets[1:], _END_TOKEN)
        self.offsets = block.offsets + np.arange(len(block.offsets))
        self.lengths = np.diff(self.offsets)
        held_out = block.carried["held_out"].to_numpy(zero_copy_only=False)
        self.trains = np.repeat(~held_out, self.lengths)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the n-gram ending at each token."""
        return np.unique(ngram_keys(self.hashes, self.offsets, n), return_inverse=True)

    def counts(
        self, totals: Sequence[np.ndarray]
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the full and leave-one-out training counts of each token's n-gram, per order."""
        doc_index = np.repeat(np.arange(len(self.lengths)), self.lengths)
        full_counts, deleted_counts = [], []
        for n, total in enumerate(totals, start=1):
            index = self.grams(n)[1]
            pairs = doc_index << 32 | index
            _, pair_index, pair_counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            full_counts.append(total[index])
            deleted_counts.append(
                full_counts[-1] - pair_counts[pair_index] * self.trains
            )
        return full_counts, deleted_counts

    def estimates(
        self, counts: Sequence[np.ndarray], size: TrainingSize, deleted: bool
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its maximum-likelihood estimate for each order.

        Set `deleted` if `counts` are leave-one-out counts. Every word is followed by a token, so a
        context's count equals that of the (n-1)-gram ending at the previous token.
        """
        left_out = self.trains & deleted
        doc_starts = self.offsets[:-1]
        context_counts = [
            size.n_tokens - left_out * np.repeat(self.lengths, self.lengths)
        ]
        n_docs = size.n_docs - left_out[doc_starts]
        context_counts += [
            previous(lower_order, self.offsets, n_docs) for lower_order in counts[:-1]
        ]
        buckets = np.where(context_counts[0] > 0, _OCTAVES, 0)
        for n, total in enumerate(context_counts[1:], start=2):
            buckets = np.where(
                total > 0, n * _OCTAVES + np.frexp(total)[1] - 1, buckets
            )
        return buckets, [
            count / np.maximum(total, 1) for count, total in zip(counts, context_counts)
        ]


def _training_counts(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(block)
    keys, index = tokens.grams(n)
    return keys, np.bincount(index[tokens.trains], minlength=len(keys))


def _held_out_cells(size: TrainingSize, block: Block, *totals: np.ndarray) -> dict:
    """Aggregate the leave-one-out estimates of the block's training tokens into histogram cells.

    A cell groups the tokens of one bucket whose estimates fall in the same log2 bins. This bounds
    the number of cells by the model order alone, while every token still contributes to the fit.
    """
    tokens = _Tokens(block)
    buckets, estimates = tokens.estimates(tokens.counts(totals)[1], size, deleted=True)
    cells, estimates = buckets[tokens.trains], [
        estimate[tokens.trains] for estimate in estimates
    ]
    for estimate in estimates:
        cells = cells * _OCTAVES + np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
    cells, index, counts = np.unique(cells, return_inverse=True, return_counts=True)
    sums = {
        f"sum{n}": np.bincount(index, estimate)
        for n, estimate in enumerate(estimates, 1)
    }
    return {"cell": cells, "count": counts, **sums}


def mixture_weights(
    buckets: np.ndarray,
    counts: np.ndarray,
    estimates: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Fit per-bucket weights that maximise held-out likelihood, using expectation-maximisation.

    Event i occurred `counts[i]` times, and `estimates[i]` holds its probabilities by increasing
    order, uniform first. Each usable component gets a pseudocount of 1 to keep its weight nonzero.
    """
    n_components = estimates.shape[1]
    usable = (
        np.arange(n_components)
        <= np.arange(n_components * _OCTAVES)[:, None] // _OCTAVES
    )
    weights = usable / usable.sum(axis=1, keepdims=True)
    for bucket in np.unique(buckets):
        event_counts = counts[buckets == bucket]
        probs = estimates[buckets == bucket]
        delta = 1.0
        while delta > tolerance:
            current = weights[bucket]
            expected = (
                current * ((event_counts / (probs @ current)) @ probs) + usable[bucket]
            )
            delta = np.abs(expected / expected.sum() - current).max()
            weights[bucket] = expected / expected.sum()
    return weights


def _score_block(
    size: TrainingSize, weights: np.ndarray, block: Block, *totals: np.ndarray
) -> dict:
    tokens = _Tokens(block)
    full_counts, deleted_counts = tokens.counts(totals)

    def score_docs(counts: list[np.ndarray], deleted: bool) -> np.ndarray:
        buckets, estimates = tokens.estimates(counts, size, deleted)
        components = [1 / (size.n_types + 1), *estimates]
        interpolated = sum(
            weight[buckets] * prob for weight, prob in zip(weights.T, components)
        )
        return run_sums(np.log10(interpolated), tokens.offsets)

    add_one_probs = (full_counts[0] + 1) / (size.n_tokens + size.n_types + 1)
    return {
        "n_tokens": tokens.lengths,
        "n_known": run_sums(full_counts[0] > 0, tokens.offsets),
        "base_score": run_sums(np.log10(add_one_probs), tokens.offsets),
        "score": score_docs(full_counts, deleted=False),
        "deleted_score": score_docs(deleted_counts, deleted=True),
    }


@dataclass(frozen=True)
class LanguageModelScores:
    """Per-document scores and the fitted mixture `weights`, which have one row per bucket."""

    scores: DataFrame
    weights: np.ndarray
    size: TrainingSize


def _training_size(corpus: Corpus, n_types: int) -> TrainingSize:
    def count_docs_and_tokens(block: Block) -> dict:
        is_train = ~block.carried["held_out"].to_numpy(zero_copy_only=False)
        return {
            "docs": [is_train.sum()],
            "tokens": [(np.diff(block.offsets) + 1)[is_train].sum()],
        }

    n_docs, n_tokens = (
        corpus.map(count_docs_and_tokens, "docs long, tokens long")
        .groupBy()
        .sum()
        .first()
    )
    return TrainingSize(n_docs or 0, n_tokens or 0, n_types)


def score_by_language_model(
    docs: DataFrame, held_out: Column, order: int = 3
) -> LanguageModelScores:
    """Train a model of `order` 1 to 3 on the rows that are not `held_out`, and score all rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. All
    out-of-vocabulary tokens share one extra type. To score one corpus against another, union them
    and hold out the one to score. N-grams are identified by 64-bit hashes and are never pruned.
    The output columns are:

    - `doc_id`, `held_out`, `n_tokens`, and `n_known`, the number of in-vocabulary tokens;
    - `score`, the log10 probability of the text;
    - `deleted_score`, the leave-one-out score, and `perplexity`, its per-token perplexity.
      Use these for filtering, since `score` is biased in favour of training documents;
    - `base_score`, an add-one unigram baseline that shows how much word order contributes.

    A null text is treated as empty and has only the end token; long texts are not truncated. A
    null `held_out` is treated as false, and null ids are preserved. Duplicate rows are each counted
    and scored. Without training rows every score is 0, and empty input returns no rows. Other
    columns are ignored.
    """
    if not 1 <= order <= 3:
        raise ValueError("The order must be 1, 2 or 3.")
    spark = docs.sparkSession
    orders = range(1, order + 1)
    with lean_scratch(spark):
        corpus = Corpus.of(docs, "doc_id", held_out.eqNullSafe(True).alias("held_out"))
        totals = [corpus.totals(partial(_training_counts, n)) for n in orders]
        size = _training_size(corpus, totals[0].n_distinct)

        cell_schema = ", ".join(
            ["cell long", "count long", *(f"sum{n} double" for n in orders)]
        )
        cells = corpus.with_totals(totals, partial(_held_out_cells, size), cell_schema)
        cell_totals = (
            cells.groupBy("cell").sum(*cells.columns[1:]).toArrow().sort_by("cell")
        )
        cell_ids, counts, *sums = (column.to_numpy() for column in cell_totals.columns)
        estimates = (
            np.column_stack([counts / (size.n_types + 1), *sums]) / counts[:, None]
        )
        weights = mixture_weights(cell_ids // _OCTAVES**order, counts, estimates)

        scores = corpus.with_totals(
            totals, partial(_score_block, size, weights), _SCORES_SCHEMA, carry=True
        )
        scores = scores.withColumn(
            "perplexity", F.expr("pow(10, -deleted_score / n_tokens)")
        )
        return LanguageModelScores(
            save_table(scores, new_scratch_path(spark, "scores")), weights, size
        )
