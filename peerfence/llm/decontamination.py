"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark texts and documents are normalised the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The automaton indexes every window of benchmark
words and scans each document once. Matches are mapped back to offsets in the original text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.columns import evaluate_once
from peerfence.llm.automaton import Automaton
from peerfence.llm.columns import (
    filter_by_annotation,
    unused_column_name,
    coalesce_text,
)
from peerfence.llm.words import (
    ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    concat_ranges,
    with_text_results,
)
from peerfence.operators.joins import lookup_join, union_all
from peerfence.staging import stage

_WORD = r"[0-9A-Za-z[^\x00-\x7F]]+"
_PASSAGE_WINDOWS = 500
_SPANS = "array<struct<start:long,end:long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS}"

# (text index, matched word indices, matching benchmark item ids)
_Match = tuple[int, np.ndarray, set[str]]


def _build_automaton(texts: pa.Array, window: int) -> Automaton:
    """Build an automaton of all `window`-word n-grams, labelled by row. Short texts match whole."""
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    lengths = np.minimum(words.counts, window)
    n_windows = (words.counts - lengths + 1) * (lengths > 0)
    rows = np.repeat(np.arange(len(texts)), n_windows)
    return Automaton.of(
        words, concat_ranges(words.word_offsets[:-1], n_windows), lengths[rows], rows
    )


def _previous_matches(words: Words, prior_results: pa.Array) -> Iterator[_Match]:
    """Yield the matches that previous scans found in the same texts."""
    word_starts = words.code_points(words.starts)
    for index, result in enumerate(prior_results.to_pylist()):
        if result and result["spans"]:
            first, end = words.word_offsets[index : index + 2]
            bounds = [(span["start"], span["end"]) for span in result["spans"]]
            starts, ends = np.searchsorted(word_starts[first:end], bounds).T
            yield index, concat_ranges(first + starts, ends - starts), set(
                result["item_ids"]
            )


def _summarize_matches(words: Words, matches: Iterable[_Match]) -> dict:
    is_hit = np.zeros(len(words.starts), bool)
    item_ids = [set() for _ in words.counts]
    for index, hit_indices, items in matches:
        is_hit[hit_indices] = True
        item_ids[index] |= items
    return {
        "n_words": words.counts,
        "n_hit": np.diff(np.searchsorted(np.flatnonzero(is_hit), words.word_offsets)),
        "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        "spans": words.marked_spans(is_hit),
    }


def _scan(
    docs: DataFrame, items: DataFrame, window: int, *prior_cols: str
) -> DataFrame:
    """Scan `docs` with an automaton built from `items`, merging in results from `prior_cols`."""
    passages = items.toArrow()
    automaton = _build_automaton(passages["text"].combine_chunks(), window)
    # Broadcast only the fields: classes are pickled by name and may not be importable on executors.
    fields = docs.sparkSession.sparkContext.broadcast(vars(automaton))
    item_ids = docs.sparkSession.sparkContext.broadcast(passages["item"].to_pylist())

    def scan_batch(texts: pa.Array, *prior_arrays: pa.Array) -> dict:
        words = Words.split(texts, ALPHANUMERIC, lower=True)
        matches = [
            match
            for results in prior_arrays
            for match in _previous_matches(words, results)
        ]
        for index, hit_indices, rows in Automaton(**fields.value).matches(words):
            matches.append(
                (index, hit_indices, {item_ids.value[row] for row in rows} - {None})
            )
        return _summarize_matches(words, matches)

    return with_text_results(docs, _RESULT_SCHEMA, scan_batch, *map(F.col, prior_cols))


def _split_passages(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return distinct `(item, text)` rows, chunking long fields with overlap to keep all windows."""
    texts = F.explode(F.array(*(F.col(field).cast("string") for field in fields)))
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), texts.alias("text")
    )
    items = items.withColumn(
        "words", evaluate_once(F.regexp_extract_all("text", F.lit(_WORD), 0))
    )
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    passages = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(_PASSAGE_WINDOWS)),
        lambda start: F.concat_ws(
            " ", F.slice("words", start, _PASSAGE_WINDOWS + window - 1)
        ),
    )
    return items.select("item", F.explode(passages).alias("text")).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 8_000_000,
) -> DataFrame:
    """Annotate benchmark overlap by adding `n_words`, `n_hit`, `item_ids` and `spans` to `docs`.

    `benchmark` has an `item_id` and the text columns `fields`, such as a question and an answer.
    Every `window`-word n-gram of a field is searched for; shorter fields must match in full.
    `n_hit` counts the words covered by any match. `spans` are the runs of such words as `(start,
    end)` in code points of the original text, end exclusive. `item_ids` are sorted as strings.

    One automaton is built and broadcast per roughly `automaton_bytes` of benchmark text. For prose
    it uses about 25 times that much memory per worker. Up to this size, the job is one scan with no
    shuffle. A larger benchmark is partitioned, with one scan per partition and the same result.

    Null or empty texts in either table have no words, and long texts are not truncated. Item ids
    are deduplicated; null ids are omitted, but their windows still match. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. An empty
    benchmark matches nothing. Other columns pass through, including nulls, except that those with
    the same name as an output column are replaced.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = _split_passages(benchmark, fields, window)
    n_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_parts = math.ceil(n_bytes / automaton_bytes)
    if n_parts == 1:
        return _scan(docs, items, window)

    items = stage(
        items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)))
    )
    last_part, *other_parts = (
        items.filter(F.col("part") == part) for part in range(n_parts)
    )
    hash_col = unused_column_name(docs, "digest")
    prior_col = unused_column_name(docs, "earlier")
    keyed_df = docs.withColumn(hash_col, F.sha2(coalesce_text(), 256))
    hits_df = union_all(
        stage(
            _scan(keyed_df, part, window)
            .filter("n_hit > 0")
            .select(hash_col, "item_ids", "spans")
        )
        for part in other_parts
    )
    # Duplicate texts have identical results, so each set holds at most one array per partition.
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans")
    ]
    prior_df = hits_df.groupBy(hash_col).agg(F.struct(*agg_exprs).alias(prior_col))
    keyed_df = lookup_join(keyed_df, prior_df, [hash_col], "left")
    return _scan(keyed_df, last_part, window, prior_col).drop(hash_col, prior_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: Any
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving the input schema."""
    is_clean = F.col("n_hit") == 0
    return filter_by_annotation(
        docs, lambda df: find_contamination(df, benchmark, **options), is_clean
    )
