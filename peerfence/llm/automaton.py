"""A word-level Aho-Corasick automaton (1975) stored in flat arrays.

Each state uses 16 bytes, and a phrase adds at most one state per word. A pointer-based character
trie uses over ten times as much memory, so a benchmark of a few megabytes would need many scans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from peerfence.llm.words import Words, lengths_to_offsets, concat_ranges

_ROOT = 0
# Symbol for out-of-vocabulary words, also used as the separator between texts.
_UNKNOWN = -1
_LOW_32_MASK = 2**32 - 1
# Ratio of new words in a lane (a chunk of the input) to words overlapping the previous lane.
_LANE_RATIO = 8


@dataclass(frozen=True)
class Automaton:
    """Phrase matcher with states numbered breadth-first; `levels` holds the first state per depth.

    For each state, `edges` stores `parent << 32 | symbol` in ascending order, `fallbacks` stores
    the failure link (the state of its longest proper suffix), and `outputs` stores the state of the
    longest phrase ending there, or the root if there is none.
    `labelled` stores the sorted `state << 32 | label` keys of all phrases.
    """

    symbols: dict[bytes, int]
    levels: np.ndarray
    edges: np.ndarray
    fallbacks: np.ndarray
    outputs: np.ndarray
    labelled: np.ndarray

    @staticmethod
    def of(
        words: Words, starts: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "Automaton":
        """Build an automaton. Phrase i is `lengths[i]` words at `starts[i]` with ID `labels[i]`."""
        word_ids, vocabulary = words.encode()
        states = np.full(len(starts), _ROOT)
        level_edges = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edge_keys = states[is_active] << 32 | word_ids[starts[is_active] + depth]
            edge_keys, inverse = np.unique(edge_keys, return_inverse=True)
            states[is_active] = sum(map(len, level_edges)) + inverse
            level_edges.append(edge_keys)

        edges = np.concatenate(level_edges)
        levels = lengths_to_offsets([*map(len, level_edges)])
        fallbacks, outputs = np.full((2, len(edges)), _ROOT, np.int32)
        outputs[states] = states
        symbols = {word: symbol for symbol, word in enumerate(vocabulary)}
        label_keys = np.unique(states << 32 | labels)
        automaton = Automaton(symbols, levels, edges, fallbacks, outputs, label_keys)
        # Failure links at each level depend only on those at shallower levels.
        for level in map(slice, levels[2:], levels[3:]):
            parents = edges[level] >> 32
            edge_symbols = edges[level] & _LOW_32_MASK
            fallbacks[level] = automaton._advance(fallbacks[parents], edge_symbols)
            outputs[level] = np.maximum(outputs[level], outputs[fallbacks[level]])
        return automaton

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state on its symbol, following failure links until an edge matches."""
        next_states = np.full(len(states), _ROOT, np.int32)
        pending = np.flatnonzero(symbols != _UNKNOWN)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            candidates = self.edges.searchsorted(edge_keys, "right") - 1
            has_edge = self.edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        A state depends on at most as many symbols as the longest phrase contains, so the input is
        split into lanes that overlap by that length and advance together in vectorized steps.
        """
        overlap = len(self.levels) - 2
        lane_size = _LANE_RATIO * max(overlap, 1)
        padded = np.pad(
            symbols, (overlap, -len(symbols) % lane_size), constant_values=_UNKNOWN
        )
        lane_starts = np.arange(0, len(symbols), lane_size)
        state_history = [np.full(len(lane_starts), _ROOT)]
        for step in range(overlap + lane_size):
            state_history.append(
                self._advance(state_history[-1], padded[lane_starts + step])
            )
        return np.column_stack(state_history[-lane_size:]).ravel()[: len(symbols)]

    def _labels(self, final_states: np.ndarray) -> np.ndarray:
        """Return the distinct labels of `final_states` and of all phrases matching a suffix."""
        matched = []
        while len(final_states := np.unique(final_states[final_states != _ROOT])):
            matched.append(final_states)
            final_states = self.outputs[self.fallbacks[final_states]]
        states = np.unique(np.concatenate(matched)).astype(np.int64)
        starts, ends = self.labelled.searchsorted([states << 32, (states + 1) << 32])
        return np.unique(
            self.labelled[concat_ranges(starts, ends - starts)] & _LOW_32_MASK
        )

    def matches(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(text index, matched word indices, labels)` for each text containing a phrase."""
        word_ids, vocabulary = words.encode()
        id_to_symbol = np.array(
            [self.symbols.get(word, _UNKNOWN) for word in vocabulary], np.int32
        )
        positions = np.arange(len(word_ids)) + words.text_of_words()
        symbols = np.full(len(word_ids) + len(words.counts), _UNKNOWN, np.int32)
        symbols[positions] = id_to_symbol[word_ids]
        outputs = self.outputs[self._states(symbols)[positions]]

        match_ends = np.flatnonzero(outputs != _ROOT)
        bounds = match_ends.searchsorted(words.word_offsets)
        for text_idx in np.flatnonzero(np.diff(bounds)):
            ends = match_ends[bounds[text_idx] : bounds[text_idx + 1]]
            lengths = self.levels.searchsorted(outputs[ends], "right") - 1
            yield text_idx, concat_ranges(ends + 1 - lengths, lengths), self._labels(
                outputs[ends]
            )
