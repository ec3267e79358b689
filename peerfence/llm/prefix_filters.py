"""Prefix filtering with multiple global orderings (Rong et al., IEEE TKDE 2013), within one task.

Sets with a Jaccard similarity of at least t share a token among the first n - ceil(t n) + 1 tokens
of each, under any global token ordering. A pair must therefore pass this test under every ordering,
and each additional ordering prunes false positives that the others missed.

All orderings begin with the tokens that occur in only one document. These can never match, so a set
is represented by its size and its remaining *shared* tokens, sorted by the first ordering.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from peerfence.llm.words import lengths_to_offsets, concat_ranges, run_sums, mix64

_SLAB_TOKENS = 4096


def _token_overlap_matrix(
    set_ids: np.ndarray, tokens: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return a boolean matrix of set pairs that share a token. `tokens[i]` is in `set_ids[i]`."""
    _, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts[column] > 1
    set_ids = set_ids[is_shared]
    column = (np.cumsum(counts > 1) - 1)[column[is_shared]]
    has_overlap = np.zeros((n_sets, n_sets), bool)
    for start in range(0, column.max(initial=-1) + 1, _SLAB_TOKENS):
        in_block = (start <= column) & (column < start + _SLAB_TOKENS)
        incidence = np.zeros((n_sets, column[in_block].max() - start + 1), np.float32)
        incidence[set_ids[in_block], column[in_block] - start] = 1
        has_overlap |= incidence @ incidence.T > 0
    return has_overlap


@dataclass(frozen=True)
class PrefixFilters:
    """Candidate filters and exact verification for a Jaccard `threshold`, in integer arithmetic."""

    threshold: Fraction
    n_orders: int

    def prefix_lengths(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the number of shared tokens in each set's prefix. A set with none cannot match."""
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    def largest_partners(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for each set, assuming all shared tokens overlap."""
        return (
            n_shared * self.threshold.denominator // self.threshold.numerator
            + n_shared
            - sizes
        )

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def candidates(
        self, sizes: np.ndarray, shared_tokens: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean matrix of set pairs that pass the length and all prefix filters."""
        n_shared = np.array([len(tokens) for tokens in shared_tokens])
        is_candidate = self.reached(
            np.minimum.outer(n_shared, n_shared), sizes[:, None], sizes
        )
        lengths = self.prefix_lengths(sizes, n_shared)
        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        for order in range(self.n_orders):
            ordered = (
                np.sort(mix64(s + np.uint64(order))) if order else s
                for s in shared_tokens
            )
            prefixes = np.concatenate(
                [tokens[:n] for tokens, n in zip(ordered, lengths)]
            )
            is_candidate &= _token_overlap_matrix(set_ids, prefixes, len(sizes))
        return is_candidate

    def links(
        self,
        sizes: np.ndarray,
        shared_tokens: Sequence[np.ndarray],
        pair_mask: np.ndarray,
        components: np.ndarray | None = None,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(i, j, overlap)` for each pair selected by `pair_mask` that meets the threshold.

        `components` holds each set's known connected component ID. If given, only edges that merge
        two components are considered, so a near-duplicate cluster needs one edge per member.
        """
        pending = pair_mask & self.candidates(sizes, shared_tokens)
        if not pending.any():
            return
        offsets = lengths_to_offsets([len(tokens) for tokens in shared_tokens])
        lengths = np.diff(offsets)
        vocabulary, token_ids = np.unique(
            np.concatenate(shared_tokens), return_inverse=True
        )
        for i in np.flatnonzero(pending.any(axis=1)):
            in_other_component = (
                True if components is None else components != components[i]
            )
            others = np.flatnonzero(pending[i] & in_other_component)
            if not len(others):
                continue
            has_token = np.zeros(len(vocabulary), bool)
            has_token[token_ids[offsets[i] : offsets[i + 1]]] = True
            other_tokens = token_ids[concat_ranges(offsets[others], lengths[others])]
            overlaps = run_sums(
                has_token[other_tokens], lengths_to_offsets(lengths[others])
            )
            matches = np.flatnonzero(self.reached(overlaps, sizes[i], sizes[others]))
            if components is not None:
                merged, first_indices = np.unique(
                    components[others[matches]], return_index=True
                )
                components = np.where(
                    np.isin(components, merged), components[i], components
                )
                matches = matches[first_indices]
            yield from (
                (i, j, overlap)
                for j, overlap in zip(others[matches], overlaps[matches])
            )
