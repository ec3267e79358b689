"""Look up the corpus-wide count of every n-gram without materializing a row per n-gram.

Documents are tokenized once into staged *blocks*. Each block sends the sorted 64-bit hashes of its
distinct n-grams, with local counts, to *buckets* that are range-partitioned by hash. A bucket sums
the counts and responds in request order, so responses omit the keys and take about one byte per
count. Skew is bounded: even the most frequent n-gram adds only one entry per sender to its bucket.

The numbers of blocks and buckets both grow with the corpus, so messages would keep shrinking.
Above `MOST_PARTNERS`, groups of blocks therefore send to *relays*, which pre-aggregate the counts,
query the buckets and forward the responses. This reduces fan-in and fan-out to about their square
root: at 100 TB a message still holds about 100 n-grams, and a task receives about 5,000 messages.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerfence.llm.columns import coalesce_text
from peerfence.llm.words import (
    NON_SPACE,
    Words,
    binary_runs,
    hash_words,
    lengths_to_offsets,
    chunk_slices,
    mix64,
)
from peerfence.operators.joins import union_all
from peerfence.staging import (
    save_table,
    stage,
    stage_measured,
    staging_scope,
    task_rows,
    temporary_folder,
)

# With this many buckets, each message from a block holds only about ten keys.
MOST_PARTNERS = 2**16

_RESPONSE_SCHEMA = "sender int, bucket int, n_keys long, counts binary, overflow binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"
_START_TOKEN = np.uint64(0x9E3779B97F4A7C15)
_OVERFLOW = 255
# Multiples of the session's rows per task. The defaults give 4 MB blocks and 1M keys per bucket.
_BLOCK_BYTES, _BUCKET_KEYS = 16, 4
_BLOCKS_PER_TASK, _MOST_TASKS = 4, 2**18
_MAX_BATCH_BYTES = 2**26
_SCRATCH_SETTINGS = {
    # Once a step is staged, its shuffle files are not needed, even to recover from executor loss.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows are megabytes in size, and Parquet readers and writers buffer a whole row group.
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}


def _block_bytes(spark: SparkSession) -> int:
    return _BLOCK_BYTES * task_rows(spark)


@contextmanager
def lean_scratch(spark: SparkSession) -> Iterator[None]:
    """Open a `staging_scope` tuned for large rows that cleans up shuffle files after each step."""
    # Arrow batches are held off-heap and again in Python, which processes one block at a time.
    batch_bytes = str(min(_block_bytes(spark), _MAX_BATCH_BYTES))
    settings = {
        **_SCRATCH_SETTINGS,
        "spark.sql.execution.arrow.maxBytesPerBatch": batch_bytes,
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with staging_scope(spark):
            yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def previous(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag `values` by one within each segment, using `fill_value` at the start of a segment."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1][np.diff(offsets) > 0]] = fill_value
    return shifted


def ngram_keys(tokens: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token, left-padding at the start of each document."""
    keys = tokens
    for _ in range(n - 1):
        keys = mix64(previous(keys, offsets, _START_TOKEN)) + tokens
    return keys


def concat_binary_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the values of a binary column into a single array of `dtype`."""
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


@dataclass(frozen=True)
class Block:
    """A batch of documents: pass-through `carried` columns and word hashes split by `offsets`."""

    number: int
    carried: dict[str, pa.Array]
    offsets: np.ndarray
    words: np.ndarray

    @staticmethod
    def pack(docs: pa.RecordBatch) -> pa.RecordBatch:
        """Tokenize `docs` and serialize the block as a single row."""
        words = Words.split(docs["text"], NON_SPACE, lower=True)
        indices, vocabulary = words.encode()
        carried = docs.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, carried.schema) as writer:
            writer.write(carried)
        # The high bytes of the indices are mostly zero, so byte shuffling improves compression.
        byte_planes = indices.view(np.uint8).reshape(-1, 4).T.tobytes()
        row = {
            "n_tokens": len(indices) + len(docs),
            "carried": sink.getvalue().to_pybytes(),
            "indices": pa.compress(byte_planes, "zstd", asbytes=True),
            "vocabulary": hash_words(vocabulary).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    @staticmethod
    def unpack(row: dict) -> "Block":
        """Deserialize a block from a row produced by `pack`."""
        batch = pa.ipc.open_stream(row["carried"]).read_next_batch()
        carried = dict(zip(batch.schema.names, batch.columns))
        offsets = lengths_to_offsets(carried.pop("n_words").to_numpy())
        byte_planes = np.frombuffer(
            pa.decompress(row["indices"], 4 * offsets[-1], "zstd"), np.uint8
        )
        indices = byte_planes.reshape(4, -1).T.ravel().view(np.int32)
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        return Block(row["block"], carried, offsets, vocabulary[indices])


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each segment at one byte per count, storing overflow values separately as int64."""
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW)
    return {
        "counts": binary_runs(np.minimum(counts, _OVERFLOW).astype(np.uint8), offsets),
        "overflow": binary_runs(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = concat_binary_values(rows["counts"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW] = concat_binary_values(rows["overflow"], np.int64)
    return counts


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, buckets: range
) -> dict:
    """Range-partition sorted distinct `keys` and `counts` into one request per non-empty bucket."""
    bucket_indices = (keys >> np.uint64(32)).astype(np.int64) * len(buckets) >> 32
    starts = np.flatnonzero(np.diff(bucket_indices, prepend=-1))
    offsets = np.append(starts, len(keys))
    return {
        "sender": np.full(len(starts), sender, np.int32),
        "bucket": (buckets.start + bucket_indices[starts]).astype(np.int32),
        "n_keys": np.diff(offsets),
        **_pack_counts(counts, offsets),
        "keys": binary_runs(keys, offsets),
    }


def _sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their totals, and each requested key's index into them."""
    keys, inverse = np.unique(
        concat_binary_values(requests["keys"], np.uint64), return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, _unpack_counts(requests)).astype(np.int64),
        inverse,
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_distinct: int = 0
) -> pa.Table:
    """Build one response per request. The first stores the bucket's `n_distinct` in `n_keys`."""
    n_keys = np.zeros(len(requests), np.int64)
    n_keys[0] = n_distinct
    packed_totals = _pack_counts(
        totals, lengths_to_offsets(requests["n_keys"].to_numpy())
    )
    return pa.table(
        {
            "sender": requests["sender"],
            "bucket": requests["bucket"],
            "n_keys": n_keys,
            **packed_totals,
        }
    )


def _aggregate_bucket(requests: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_counts_by_key(requests)
    return _build_responses(requests, totals[inverse], np.count_nonzero(totals))


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    _, _, inverse = _sum_counts_by_key(requests)
    return _build_responses(
        requests, _unpack_counts(answers.sort_by("bucket"))[inverse]
    )


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _group_round_robin(rows: DataFrame, number: str, n_tasks: float) -> GroupedData:
    """Group by the dense ID column `number`, partitioned round-robin to avoid hash skew."""
    n_partitions = max(
        min(math.ceil(n_tasks), _MOST_TASKS), _num_shuffle_partitions(rows.sparkSession)
    )
    return rows.repartitionById(n_partitions, number).groupBy(number)


@dataclass(frozen=True)
class Totals:
    """Staged responses for all blocks, and the number of distinct keys with a positive total."""

    answers: DataFrame
    n_distinct: int


def _answered(requests: DataFrame, n_buckets: int) -> Totals:
    responses = _group_round_robin(requests, "bucket", n_buckets).applyInArrow(
        _aggregate_bucket, _RESPONSE_SCHEMA
    )
    return Totals(*stage_measured(responses, "coalesce(sum(n_keys), 0)"))


def _aggregate_via_relays(requests: DataFrame, n_relays: int, n_buckets: int) -> Totals:
    """Compute totals like `_answered`, for requests whose `bucket` column identifies a relay."""

    def pre_aggregate(relay_requests: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_counts_by_key(relay_requests)
        return pa.table(
            _build_requests(
                relay_requests["bucket"][0].as_py(), keys, sums, range(n_buckets)
            )
        )

    with temporary_folder(requests.sparkSession, "requests") as folder:
        relays = _group_round_robin(save_table(requests, folder), "bucket", n_relays)
        totals = _answered(
            relays.applyInArrow(pre_aggregate, _REQUEST_SCHEMA), n_buckets
        )
        cogrouped = relays.cogroup(
            _group_round_robin(totals.answers, "sender", n_relays)
        )
        return Totals(
            stage(cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA)),
            totals.n_distinct,
        )


@dataclass(frozen=True)
class Corpus:
    """Staged blocks with IDs below `n_blocks`. `n_tokens` counts words plus one per document."""

    blocks: DataFrame
    n_blocks: int
    n_tokens: int
    carried: StructType

    @staticmethod
    def of(docs: DataFrame, *carried: Column | str) -> "Corpus":
        """Tokenize `docs` into staged blocks, splitting on ASCII whitespace and lowercasing A-Z."""
        block_bytes = _block_bytes(docs.sparkSession)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    Block.pack(batch[chunk])
                    for chunk in chunk_slices(batch["text"], block_bytes)
                )

        packed_df = docs.select(*carried, coalesce_text().alias("text")).mapInArrow(
            pack_blocks,
            "n_tokens long, carried binary, indices binary, vocabulary binary",
        )
        indexed_df = packed_df.withColumn("id", F.monotonically_increasing_id())
        partition_id = "shiftright(id, 33)"
        row_index = f"(id & {2**33 - 1})"
        blocks, metrics = stage_measured(
            indexed_df,
            f"array(sum(n_tokens), max({partition_id}) + 1, max({row_index}) + 1)",
        )
        n_tokens, n_partitions, blocks_per_partition = (
            metric or 0 for metric in metrics
        )
        blocks = blocks.withColumn(
            "block",
            F.expr(f"int({partition_id} * {blocks_per_partition} + {row_index})"),
        )
        schema = docs.select(*carried).schema.toNullable()
        return Corpus(blocks, n_partitions * blocks_per_partition, n_tokens, schema)

    def map(self, func: Callable[[Block], dict], output_schema: str) -> DataFrame:
        """Apply `func` to each block, producing rows that match `output_schema` (DDL)."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(func(Block.unpack(row.as_py())))

        return self.blocks.mapInArrow(process_batches, output_schema)

    def totals(self, count: Callable[[Block], tuple[np.ndarray, np.ndarray]]) -> Totals:
        """Sum counts by key across blocks. `count` returns sorted distinct keys and their counts."""
        spark = self.blocks.sparkSession
        min_buckets = math.ceil(self.n_tokens / (_BUCKET_KEYS * task_rows(spark)))
        n_buckets = max(min_buckets, _num_shuffle_partitions(spark))

        def build_block_requests(get_recipients: Callable[[int], range]) -> DataFrame:
            return self.map(
                lambda block: _build_requests(
                    block.number, *count(block), get_recipients(block.number)
                ),
                _REQUEST_SCHEMA,
            )

        fan_out = max(self.n_blocks, n_buckets)
        if fan_out <= MOST_PARTNERS:
            return _answered(
                build_block_requests(lambda _: range(n_buckets)), n_buckets
            )
        # The relays of each group use the same IDs as its blocks.
        group_size = math.isqrt(fan_out) + 1
        requests = build_block_requests(
            lambda block_id: range(
                block_id // group_size * group_size,
                (block_id // group_size + 1) * group_size,
            )
        )
        return _aggregate_via_relays(
            requests, self.n_blocks + group_size, max(n_buckets, group_size)
        )

    def with_totals(
        self,
        totals: list[Totals],
        func: Callable[..., dict],
        output_schema: str,
        carry: bool = False,
    ) -> DataFrame:
        """Like `map`, but also pass `func` the block's key counts from each of `totals`, in order.

        With `carry`, `func` must return one row per document, and pass-through columns are added.
        """
        schema = StructType(
            [*(self.carried if carry else ()), *StructType.fromDDL(output_schema)]
        )
        arrow_schema = to_arrow_schema(schema)
        n_totals = len(totals)

        def process_block(packed: pa.Table, answers: pa.Table) -> pa.Table:
            block, answers = Block.unpack(packed.to_pylist()[0]), answers.sort_by(
                "bucket"
            )
            kinds = answers["kind"].to_numpy()
            counts = [
                _unpack_counts(answers.filter(kinds == kind))
                for kind in range(n_totals)
            ]
            output_columns = block.carried | func(block, *counts)
            return pa.table(
                {name: output_columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

        answers = union_all(
            total.answers.withColumn("kind", F.lit(kind))
            for kind, total in enumerate(totals)
        )
        n_tasks = self.n_blocks / _BLOCKS_PER_TASK
        cogrouped = _group_round_robin(self.blocks, "block", n_tasks).cogroup(
            _group_round_robin(answers, "sender", n_tasks)
        )
        return cogrouped.applyInArrow(process_block, schema)
