"""Mix possibly overlapping sources according to target weights.

Word counts are aggregated by *pattern*, the set of sources a document belongs to. A minimum-cost
flow allocates words from each pattern to each source, minimising repetition and spreading it
evenly. Within a pattern, documents are sorted in a seeded order that repeats for each additional
copy, and each source is assigned the next contiguous range. Only the range boundaries (cuts) are
stored, so a plan is small and applying it does not shuffle any text.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from peerfence.llm.columns import unused_column_name, coalesce_text, word_count
from peerfence.llm.flow import Pattern, Source, capped_targets, min_cost_max_flow
from peerfence.operators.ordering import with_preceding_aggregate
from peerfence.staging import stage, staging_scope

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
# End of a source's range: (source, number of full copies, exclusive upper bound on the sort key).
Cut = tuple[Source, int, int]


def round_robin_weights(*weights: float) -> Weights:
    """Assign `weights` round-robin to the input sources, in code point order with nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _broadcast_table(
    spark: SparkSession, schema: str, records: Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame of plan data with a broadcast hint; `max_memberships` bounds its size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )
    return F.broadcast(spark.createDataFrame(table, schema))


def _source_pattern(docs: DataFrame, source_col: str) -> Column:
    sources = F.col(source_col)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        return F.array(sources.cast("string"))
    sorted_sources = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    return F.when(F.size(sources) > 0, sorted_sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _seeded_sort_key(seed: int) -> Column:
    """Return a deterministic pseudorandom sort key in [0, 2^62) for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", coalesce_text()), 2)


@dataclass(frozen=True)
class MixPlan:
    """Available and target word counts per source, and the document ranges to sample."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    flow: dict[Pattern, dict[Source, int]]
    cuts: dict[Pattern, list[Cut]]
    sources: str
    seed: int

    def source_table(self, spark: SparkSession) -> DataFrame:
        """Return `(source, source_size, target)` rows for comparing a mix with its targets."""
        records = [
            (name, size, self.targets[name]) for name, size in self.source_sizes.items()
        ]
        return _broadcast_table(
            spark, "source string, source_size long, target double", records
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Add or replace `drawn_for`, an array with the source of each sampled copy of the row."""
        return self._with_draws(docs, "drawn_for")

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` as many times as it is sampled, preserving all columns."""
        draws_col = unused_column_name(docs, "draws")
        return (
            self._with_draws(docs, draws_col)
            .withColumn(draws_col, F.explode(draws_col))
            .drop(draws_col)
        )

    def _with_draws(self, docs: DataFrame, output_col: str) -> DataFrame:
        pattern_col, cuts_col, sort_key_col = (
            unused_column_name(docs, name) for name in ("pattern", "cuts", "turn")
        )
        plan = _broadcast_table(
            docs.sparkSession,
            f"{pattern_col} array<string>, {cuts_col} array<struct<source:string,copy:int,turn:long>>",
            list(self.cuts.items()),
        )

        def count_copies_before(cut: Column) -> Column:
            return F.coalesce(
                cut["copy"] + (F.col(sort_key_col) < cut["turn"]).cast("int"), F.lit(0)
            )

        def repeat_source(cut: Column, i: Column) -> Column:
            n_copies = count_copies_before(cut) - count_copies_before(
                F.get(cuts_col, i - 1)
            )
            return F.array_repeat(cut["source"], n_copies)

        draws = F.when(
            coalesce_text().rlike(r"\S"),
            F.flatten(F.transform(cuts_col, repeat_source)),
        )
        return (
            docs.withColumn(sort_key_col, _seeded_sort_key(self.seed))
            .join(
                plan, _source_pattern(docs, self.sources) == F.col(pattern_col), "left"
            )
            .withColumn(output_col, F.coalesce(draws, F.array().cast("array<string>")))
            .drop(pattern_col, cuts_col, sort_key_col)
        )


def _pattern_sizes(doc_sizes: DataFrame, max_memberships: int) -> dict[Pattern, int]:
    totals = (
        doc_sizes.groupBy("pattern")
        .agg(F.sum("size"))
        .limit(max_memberships + 1)
        .collect()
    )
    if sum(len(pattern) for pattern, _ in totals) > max_memberships:
        raise ValueError(
            f"The patterns name over {max_memberships} sources in all. "
            "Merge small sources, or raise max_memberships."
        )
    totals.sort(key=lambda row: [_nulls_last_key(source) for source in row.pattern])
    return {tuple(pattern): size for pattern, size in totals}


def _align_cuts(
    doc_sizes: DataFrame,
    pattern_sizes: Mapping[Pattern, int],
    flow: Mapping[Pattern, Mapping[Source, int]],
) -> dict[Pattern, list[Cut]]:
    """Align the end of each source's range to the nearest document boundary."""
    range_ends = _broadcast_table(
        doc_sizes.sparkSession,
        "pattern array<string>, source string, copy int, word long",
        [
            (pattern, source, *divmod(end, pattern_sizes[pattern]))
            for pattern, allocations in flow.items()
            for source, end in zip(allocations, accumulate(allocations.values()))
        ],
    )
    boundaries = (
        with_preceding_aggregate(
            doc_sizes, "start", "sum", "size", ["pattern"], ["turn"]
        )
        .join(range_ends, "pattern")
        .where("start <= word AND word < start + size")
        .withColumn("turn", F.expr("turn + IF(2 * (word - start) > size, 1, 0)"))
        .collect()
    )
    cuts = defaultdict(list)
    for end in sorted(boundaries, key=lambda row: (row["copy"], row["word"])):
        cuts[tuple(end["pattern"])].append((end["source"], end["copy"], end["turn"]))
    return dict(cuts)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    sources: str = "source",
    seed: int = 0,
    max_memberships: int = 200_000,
) -> MixPlan:
    """Plan a mix of `budget` times the word count of `docs`, with up to `max_copies` per document.

    The `sources` column holds a source name or an array of names. `weights` maps names to weights,
    or is a function that builds that mapping from the sorted names; sources without a weight are
    not sampled. Each target is capped at `max_copies` times the source's word count, and the excess
    is redistributed to the other sources. Documents are never split, so each range boundary is off
    by at most half a document. Overlapping sources may fall short of their targets: see
    `MixPlan.flow`.

    `max_memberships` limits the plan size, measured as the number of sources summed over all
    distinct patterns. Exceeding it raises `ValueError` rather than dropping a source.

    A null name, null array or empty array maps to the source None. Null and empty texts have no
    words and are never sampled; long texts are counted in full. Rows with the same id (including
    null), text and sources are all counted, and are sampled together as if they were one document.
    Empty input returns an empty plan. Other columns are ignored. The plan is deterministic for a
    given `seed`, regardless of row order or partitioning.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and max_copies must be at least 1."
        )
    with staging_scope(docs.sparkSession):
        doc_sizes = stage(
            docs.groupBy(
                _source_pattern(docs, sources).alias("pattern"),
                _seeded_sort_key(seed).alias("turn"),
            ).agg(F.sum(word_count()).alias("size"))
        )
        pattern_sizes = _pattern_sizes(doc_sizes, max_memberships)
        source_sizes: Counter[Source] = Counter()
        for pattern, size in pattern_sizes.items():
            source_sizes.update(dict.fromkeys(pattern, size))
        if callable(weights):
            weights = weights(sorted(source_sizes, key=_nulls_last_key))
        caps = {source: max_copies * size for source, size in source_sizes.items()}
        targets = capped_targets(budget * sum(pattern_sizes.values()), weights, caps)
        quotas = {source: round(target) for source, target in targets.items()}
        flow = min_cost_max_flow(pattern_sizes, quotas, max_copies)
        return MixPlan(
            dict(source_sizes),
            targets,
            flow,
            _align_cuts(doc_sizes, pattern_sizes, flow),
            sources,
            seed,
        )
