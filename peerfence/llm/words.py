"""Vectorised word tokenisation with NumPy, operating on the UTF-8 bytes of Arrow arrays.

Tasks process their input in chunks of about 1 MB, so memory usage depends on the longest text
rather than on partition size.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerfence.llm.columns import coalesce_text, with_struct_fields

CHUNK_BYTES = 2**20
ASCII_SPACE = b" \t\n\v\f\r"
# Lookup tables for bytes.translate that map word bytes to 1. Newlines must always map to 0.
NON_SPACE = bytes(byte not in ASCII_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of `values` delimited by `offsets`. Empty runs sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def binary_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of `values` into one element of an Arrow binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_words(words: list[bytes] | list[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class Words:
    """Tokenised texts, with words stored as byte ranges in a buffer of newline-terminated texts."""

    buffer: bytes
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @staticmethod
    def split(texts: pa.Array, alphabet: bytes, lower: bool = False) -> "Words":
        """Tokenise `texts` into runs of `alphabet` bytes.

        Nulls are treated as empty strings. `lower` only lowercases A-Z.
        """
        contents = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        buffer = b"\n".join([*contents, b""])
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, contents), np.int64, len(contents)) + 1
        )
        in_word = np.frombuffer(buffer.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        word_offsets = np.searchsorted(starts, text_offsets)
        buffer = buffer.lower() if lower else buffer
        return Words(buffer, text_offsets, in_word, starts, ends, word_offsets)

    @property
    def data(self) -> np.ndarray:
        """The buffer as an array of bytes."""
        return np.frombuffer(self.buffer, np.uint8)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def text_of_words(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each buffer position."""
        return np.searchsorted(self.text_offsets, positions, "right") - 1

    def encode(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words and return `(indices, vocabulary)`."""
        tokens = binary_runs(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = tokens.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return encoded.indices.to_numpy(), vocabulary

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert buffer positions to code point offsets from the start of their texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_offsets[self.text_at(positions)]
        n_skipped = continuations.searchsorted(positions) - continuations.searchsorted(
            text_starts
        )
        return positions - text_starts - n_skipped

    def span_lists(
        self, starts: np.ndarray, ends: np.ndarray, **extras: Any
    ) -> pa.Array:
        """Convert byte ranges to per-text lists of `(start, end, *extras)` in code points.

        `starts` must be sorted in ascending order.
        """
        fields = {
            "start": self.code_points(starts),
            "end": self.code_points(ends),
            **extras,
        }
        spans = pa.record_batch(fields).to_struct_array()
        offsets = np.searchsorted(starts, self.text_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, spans)

    def marked_spans(self, mask: np.ndarray) -> pa.Array:
        """Merge consecutive words selected by `mask` into spans, in the `span_lists` format."""
        indices = np.flatnonzero(mask)
        # Adding the text index leaves a gap between texts, so spans never cross a text boundary.
        shifted = indices + self.text_at(self.starts[indices])
        first = indices[np.diff(shifted, prepend=-2) > 1]
        last = indices[np.diff(shifted, append=np.iinfo(np.int64).max) > 1]
        return self.span_lists(self.starts[first], self.ends[last])


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each covering at most `chunk_bytes` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk_ids = lengths_to_offsets(sizes)[:-1] // chunk_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def with_text_results(
    docs: DataFrame,
    schema_ddl: str,
    func: Callable[..., Mapping[str, Any]],
    *extra_cols: Column
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `func` to each chunk of texts and `extra_cols`."""
    schema = arrow_schema(schema_ddl)

    def process_batch(*inputs: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in inputs))
            for chunk in chunk_slices(inputs[0])
        ]
        batches = [
            pa.record_batch(result).select(schema.names).cast(schema)
            for result in results
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    batch_udf = F.arrow_udf(process_batch, StructType.fromDDL(schema_ddl))
    return with_struct_fields(docs, batch_udf(coalesce_text(), *extra_cols))
