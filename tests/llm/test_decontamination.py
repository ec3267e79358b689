"""Test automaton-based decontamination against a brute-force sliding-window search."""

import re

import pytest

from peerfence.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_records,
    generate_prose,
    assert_same_multiset,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEMS = [
    (10, generate_prose("first", 30)),
    (9, generate_prose("first", 12)),
    (9, "Two, words"),
    (2, "école"),
    (3, "a a a a a a a a a a a"),
    (None, "nul"),
    (4, None),
    (5, " ... "),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


def reference_search(text):
    word_matches = list(re.finditer(WORD_PATTERN, lower(text)))
    tokens = [match[0] for match in word_matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_tokens = re.findall(WORD_PATTERN, lower(item_text))
        width = min(10, len(item_tokens))
        windows = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
        }
        for i in range(len(tokens) if item_tokens else 0):
            if tuple(tokens[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                item_ids.add(item_id)
    starts = [
        word_matches[i].start()
        for i in sorted(hit_positions)
        if i - 1 not in hit_positions
    ]
    ends = [
        word_matches[i].end()
        for i in sorted(hit_positions)
        if i + 1 not in hit_positions
    ]
    return (
        len(word_matches),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize("automaton_bytes", [500_000, 120])
def test_hits_and_offsets_match_reference_search(spark, automaton_bytes):
    leaked_tokens = re.findall(WORD_PATTERN, BENCHMARK_ITEMS[0][1])
    uppercase_excerpt = re.sub(
        "[a-z]", lambda match: match[0].upper(), "--\n".join(leaked_tokens[3:15])
    )
    texts = [
        f"\U0001f332 né {uppercase_excerpt}! {generate_prose(1, 20)} école two words",
        " ".join(leaked_tokens[:9]),
        " ".join(leaked_tokens[9:18]),
        "x" + " ".join(leaked_tokens[:10]),
        f"{generate_prose(2, 20_000)} {' '.join(leaked_tokens[:10])}",
        "école",
        "école",
    ]
    records = list(enumerate(texts)) + make_edge_case_records()
    docs_df = documents(spark, records, "n_hit", "spans", "digest", "earlier")
    actual = find_contamination(
        docs_df, benchmark(spark), automaton_bytes=automaton_bytes
    ).collect()
    assert_same_multiset(
        [
            (r.doc_id, r.n_words, r.n_hit, r.item_ids, [*map(tuple, r.spans)])
            for r in actual
        ],
        [(doc_id, *reference_search(text)) for doc_id, text in records],
    )
    assert {(row.digest, row.earlier) for row in actual} == {("own", "own")}


def test_finds_every_window_of_long_benchmark_item(spark):
    tokens = [f"w{n}\U0001f332" for n in range(1503)]
    docs_df = documents(spark, [(n, " ".join(tokens[n : n + 10])) for n in range(1503)])
    benchmark_df = benchmark(spark, [(1, ", ".join(tokens))])
    result_df = find_contamination(docs_df, benchmark_df, automaton_bytes=8000).select(
        "doc_id", "n_hit"
    )
    assert_same_multiset(
        result_df.collect(), [(n, 10 * (n <= 1493)) for n in range(1503)]
    )


def test_matches_question_and_answer_fields_separately(spark):
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "a b c", "d e f")],
    )
    docs_df = documents(spark, [(1, "b c d e"), (2, "D, E, F"), (3, "a b c")], "n_hit")
    clean_df = drop_contaminated(
        docs_df, benchmark_df, window=3, fields=["question", "answer"]
    )
    assert_same_multiset(clean_df.collect(), [(1, "b c d e", "own")])


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    docs_df = documents(spark, make_edge_case_records())
    assert_same_multiset(
        drop_contaminated(docs_df, benchmark(spark, [])).collect(),
        make_edge_case_records(),
    )
