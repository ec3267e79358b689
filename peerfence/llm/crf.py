"""A linear-chain conditional random field (CRF) with binary tags (Lafferty et al., 2001).

A tag sequence scores the sum of its tagged words' feature weights, plus a *coupling* weight for
each adjacent tagged pair. With binary tags and untagged boundaries, any transition matrix reduces
to that coupling and a bias. Features are the word, its prefixes and suffixes, and its neighbours.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from peerfence.llm.words import Words, hash_words, mix64

_FEATURE_BITS = 22
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTHS = (3, 4)
# Row indices into `Chain.slots` for the whole word and its prefixes from 7 down to 4 characters.
WORD_AND_STEM_LENGTHS = (0, 5, 4, 3, 2)
_MAX_SCORE = 30.0


def encode_casefolded(words: Words) -> tuple[np.ndarray, list[str]]:
    """Encode with `Words.encode`, returning the vocabulary as case-folded strings."""
    indices, vocabulary = words.encode()
    casefolded = b"\n".join(vocabulary).decode(errors="replace").casefold()
    return indices, casefolded.split("\n") if vocabulary else []


def prefix_keys(vocabulary: Sequence[str], lengths: Sequence[int]) -> list[np.ndarray]:
    """Hash every word's prefix at each of the given `lengths`, which must be ascending."""
    max_length = lengths[-1]
    characters = (
        np.array(vocabulary, f"U{max_length}").view(np.uint32).reshape(-1, max_length)
    )
    keys = [np.ones(len(vocabulary), np.uint64)]
    for column in characters.T:
        keys.append(mix64(keys[-1] + column))
    return [keys[length] for length in lengths]


@dataclass(frozen=True)
class Chain:
    """Concatenated texts: each word's type, each type's weight indices, and the text boundaries.

    The last two rows of `slots` hold a type's previous-word and next-word context features.
    """

    types: np.ndarray
    slots: np.ndarray
    follows: np.ndarray

    @staticmethod
    def of(words: Words) -> "Chain":
        """Build a chain of hashed features from `words`."""
        types, vocabulary = encode_casefolded(words)
        hashes = hash_words(vocabulary)
        suffixes = prefix_keys([word[::-1] for word in vocabulary], _SUFFIX_LENGTHS)
        keys = np.array(
            [
                hashes,
                *prefix_keys(vocabulary, _PREFIX_LENGTHS),
                *suffixes,
                hashes,
                hashes,
            ]
        )
        keys += np.arange(len(keys), dtype=np.uint64)[:, None]
        slots = (mix64(keys) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
        has_prev = np.ones(len(types), bool)
        has_prev[words.word_offsets[:-1][words.counts > 0]] = False
        return Chain(types, slots, has_prev)


def forward_odds(emissions: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """Compute each word's tag odds given the words up to it: o' = e (1 + k o) / (1 + o).

    These steps compose as 2 x 2 matrices, so the chain is split into segments and vectorised across
    them. The first pass computes each segment's matrix; the second starts from its true input odds.
    """
    n = len(emissions)
    length = max(1, math.isqrt(n // 8))
    e, k = (
        np.pad(values, (0, -n % length), constant_values=1).reshape(-1, length).T.copy()
        for values in (emissions, couplings)
    )
    untagged, tagged = np.repeat(np.eye(2)[:, :, None], e.shape[1], axis=2)
    for step in range(length):
        untagged, tagged = untagged + tagged, e[step] * (untagged + k[step] * tagged)
        untagged, tagged = untagged / untagged[0], tagged / untagged[0]
    initial_odds = [0.0]
    for a, b, c, d in zip(*tagged.tolist(), *untagged.tolist()):
        initial_odds.append((a + b * initial_odds[-1]) / (c + d * initial_odds[-1]))
    odds = np.array(initial_odds[:-1])
    for step in range(length):
        odds = e[step] = e[step] * (1 + k[step] * odds) / (1 + odds)
    return e.T.ravel()[:n]


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact marginals P(word tagged) and P(word and previous word both tagged)."""
    emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
    couplings = np.where(has_prev, math.exp(coupling), 1.0)
    forward = forward_odds(emissions, couplings)
    backward = forward_odds(emissions[::-1], np.roll(couplings[::-1], 1))[::-1]
    odds = forward * backward / emissions
    marginals = odds / (1 + odds)
    prev_odds = has_prev * couplings * np.roll(forward, 1)
    return marginals, marginals * prev_odds / (1 + prev_odds)


def _word_scores(chain: Chain, slot_weights: np.ndarray, bias: float) -> np.ndarray:
    prev_weights, next_weights = slot_weights[-2:].take(chain.types, axis=1)
    context = np.roll(prev_weights, 1) * chain.follows + np.roll(
        next_weights * chain.follows, -1
    )
    return slot_weights[:-2].sum(axis=0)[chain.types] + context + bias


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF: one weight per hashed feature, plus the `bias` and `coupling`."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, chain: Chain) -> np.ndarray:
        """Return the probability that each word of `chain` is tagged."""
        scores = _word_scores(chain, self.weights[chain.slots], self.bias)
        return forward_backward(scores, chain.follows, self.coupling)[0]


def fit_tagger(
    batches: Sequence[tuple[Chain, np.ndarray]], n_steps: int = 400, lr: float = 0.5
) -> Tagger:
    """Maximise the conditional likelihood of the `(chain, tags)` batches with AdaGrad.

    Cycles through the batches for `n_steps` steps or one full epoch, whichever is longer.
    """
    weights, grad_sq_sums = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    n_tagged, n_words = (
        sum(count(tags) for _, tags in batches) for count in (np.sum, len)
    )
    shared = np.array([math.log((n_tagged + 0.01) / (n_words + 1)), 0])
    shared_sq_sums = np.zeros(2)
    for chain, tags in islice(cycle(batches), max(n_steps, len(batches))):
        scores = _word_scores(chain, weights[chain.slots], shared[0])
        marginals, pair_marginals = forward_backward(scores, chain.follows, shared[1])
        residuals = tags - marginals
        word_grad, prev_grad, next_grad = (
            np.bincount(chain.types, values, chain.slots.shape[1])
            for values in (
                residuals,
                np.roll(residuals * chain.follows, -1),
                np.roll(residuals, 1) * chain.follows,
            )
        )
        slots, inverse = np.unique(chain.slots.ravel(), return_inverse=True)
        slot_grads = np.concatenate(
            [word_grad] * (len(chain.slots) - 2) + [prev_grad, next_grad]
        )
        gradient = np.bincount(inverse, slot_grads)
        grad_sq_sums[slots] += gradient**2
        weights[slots] += lr * gradient / np.sqrt(grad_sq_sums[slots] + 0.1)

        tagged_pairs = np.sum(tags & np.roll(tags, 1) & chain.follows)
        gradient = np.array([residuals.sum(), tagged_pairs - pair_marginals.sum()])
        shared_sq_sums += gradient**2
        shared += lr * gradient / np.sqrt(shared_sq_sums + 0.1)
    return Tagger(weights, *shared.tolist())
