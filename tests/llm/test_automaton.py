"""Test the word automaton against a brute-force phrase search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from peerfence.llm.automaton import Automaton
from peerfence.llm.words import NON_SPACE, Words
from tests.llm.corpora import generate_prose


def split(texts):
    return Words.split(pa.array(map(" ".join, texts), pa.string()), NON_SPACE)


def automaton_search(phrases, texts):
    patterns, words = split(phrases), split(texts)
    automaton = Automaton.of(
        patterns, patterns.word_offsets[:-1], patterns.counts, np.arange(len(phrases))
    )
    return {
        text_index: (set(positions - words.word_offsets[text_index]), set(labels))
        for text_index, positions, labels in automaton.matches(words)
    }


def reference_search(phrases, texts):
    matches = {}
    for text_index, text in enumerate(texts):
        for label, phrase in enumerate(phrases):
            for start in range(len(text)):
                if text[start : start + len(phrase)] == phrase:
                    positions, labels = matches.setdefault(text_index, (set(), set()))
                    positions.update(range(start, start + len(phrase)))
                    labels.add(label)
    return matches


@pytest.mark.parametrize("seed", range(60))
def test_finds_overlapping_nested_and_repeated_phrases(seed):
    rng = random.Random(seed)
    alphabet = "abcd"[: 1 + seed % 4]
    min_length = 1 + seed % 5
    phrases = [rng.choices(alphabet, k=rng.randint(min_length, 8)) for _ in range(20)]
    texts = [
        rng.choices(9 * alphabet + "x", k=n) for n in (0, 1, 3, 3, 0, 7, 20, 64, 300)
    ]
    assert automaton_search(phrases, texts) == reference_search(phrases, texts)


def test_matches_do_not_cross_text_boundaries():
    assert automaton_search(["abc"], ["xab", "c", "", "a", "bc", "abc"]) == {
        5: ({0, 1, 2}, {0})
    }


def test_empty_inputs_return_no_matches():
    assert (
        automaton_search([], ["abc"])
        == automaton_search(["a"], [""])
        == automaton_search(["a"], [])
        == {}
    )


def test_ngram_automaton_memory_is_bounded_relative_to_text_size():
    words = split([[generate_prose("item", 20_000)]])
    starts = np.arange(20_000 - 9)
    automaton = Automaton.of(
        words, starts, np.full(len(starts), 10), np.zeros_like(starts)
    )
    arrays = [
        value for value in vars(automaton).values() if isinstance(value, np.ndarray)
    ]
    assert sum(array.nbytes for array in arrays) < 30 * len(words.buffer)
