"""Tests for the quality rules, with counts checked against a pure-Python reference."""

import random
import re
from collections import Counter

import pytest

from peerfence.llm.quality_rules import Rule, apply_quality_rules, drop_low_quality
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    get_physical_plan,
    generate_prose,
    uses_python_workers,
    assert_same_multiset,
    words,
)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_records = [(n, "".join(rng.choices("ab#  \n", k=n))) for n in range(120)]
    records = random_records + make_edge_case_records()
    result_df = apply_quality_rules(
        documents(spark, records, "N_WORDS", "kept", "record", "a.b")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_same_multiset(
        result_df.select("doc_id", *count_columns, "record", "`a.b`").collect(),
        [(doc_id, *reference_counts(text), "own", "own") for doc_id, text in records],
    )


def test_each_rule_rejects_only_its_targeted_text(spark):
    tokens = words(generate_prose(2, 120).replace(".", "").replace(",", ""))
    lines = [" ".join(tokens[start : start + 6]) for start in range(0, 120, 6)]
    texts_by_rule = {
        "": " ".join(tokens[:50]),
        "too_short": " ".join(tokens[:49]),
        "repetitive": " ".join(tokens[:40] * 2),
        "odd_word_length": " ".join(w if len(w) < 5 else w * 4 for w in tokens),
        "many_symbols": " ".join(w if len(w) < 5 else f"#{w}" for w in tokens),
        "few_stop_words": " ".join(f"{w}s" for w in tokens),
        "repeated_lines": "\n".join([" ".join(tokens)] + ["buy it now"] * 4),
        "mostly_short_lines": "\n".join(
            f"{a} {b}" for a, b in zip(tokens[::2], tokens[1::2])
        ),
        "mostly_bullets": "\n".join(f"• {line}" for line in lines),
        "many_ellipses": "\n".join(f"{line}... " for line in lines),
    }
    result_df = apply_quality_rules(
        documents(spark, list(enumerate(texts_by_rule.values())))
    ).sort("doc_id")
    assert [(",".join(row.failed_rules), row.kept) for row in result_df.collect()] == [
        (rule_name, not rule_name) for rule_name in texts_by_rule
    ]


def test_bounds_are_inclusive_and_empty_rule_list_keeps_all_rows(spark):
    docs_df = documents(spark, [(1, "a #"), (2, "# #"), (3, None)])
    rules = [Rule("symbols", "symbol_ratio", at_most=0.5)]
    assert_same_multiset(
        drop_low_quality(docs_df, rules).select("doc_id").collect(), [(1,), (3,)]
    )
    assert drop_low_quality(docs_df, []).count() == 3
    with pytest.raises(ValueError):
        Rule("typo", "n_wrods")


def test_filtering_preserves_columns_and_avoids_redundant_tokenization(spark, tmp_path):
    records = [(1, generate_prose(1, 90)), (2, None), (3, "")]
    documents(spark, records, "kept", "original").write.parquet(f"{tmp_path}/docs")
    filtered_df = drop_low_quality(spark.read.parquet(f"{tmp_path}/docs"))
    assert get_physical_plan(filtered_df).count("regexp_extract_all(coalesce(text") <= 2
    assert "Exchange" not in get_physical_plan(filtered_df) and not uses_python_workers(
        filtered_df
    )
    assert_same_multiset(filtered_df.collect(), [(*records[0], "own", "own")])


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
