"""Per-stage and end-to-end pipeline tests on documents with injected defects."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peerfence.staging import stage
from tests.helpers import make_df
from tests.llm.corpora import generate_prose, assert_same_multiset

SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "spans",
    "identity",
    "turn",
    "size",
    "order",
    "original",
    "shard",
]
BENCHMARK_QUESTION = generate_prose("question", 25)

CLEAN_RECORDS = [
    *((n, generate_prose(n, 120), "en", ["a", "b", None][n % 3]) for n in range(60)),
    (None, generate_prose("unnamed", 100), None, "a"),
    (70, generate_prose("long", 30_000), "en", "c"),
]
LOW_QUALITY_RECORDS = [
    (100, None, None, None),
    (101, "", "en", "a"),
    (102, "buy it now " * 50, "en", "a"),
    (103, generate_prose("symbols", 90).replace(" ", " | "), "en", "b"),
]
DUPLICATE_RECORDS = [
    CLEAN_RECORDS[0],
    (110, CLEAN_RECORDS[1][1], "en", "a"),
    (111, CLEAN_RECORDS[2][1] + " Read more.", "en", "b"),
]
CONTAMINATED_RECORDS = [
    (
        120,
        f"{generate_prose('before', 60)} {BENCHMARK_QUESTION} {generate_prose('after', 60)}",
        "en",
        "b",
    )
]


def write_input_tables(spark, data_dir, records):
    docs_df = make_df(spark, SCHEMA, records).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, BENCHMARK_QUESTION)]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline once and return each stage's output, keyed by stage name."""
    data_dir = write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_RECORDS + LOW_QUALITY_RECORDS + DUPLICATE_RECORDS + CONTAMINATED_RECORDS,
    )
    stage_outputs = []

    def stage_spy(df):
        stage_outputs.append(stage(df))
        return stage_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stage", stage_spy)
        assert corpus_pipeline.run(spark, data_dir) is stage_outputs[-1]
    return {
        name: df
        for (name, _), df in zip(corpus_pipeline.STAGES, stage_outputs, strict=True)
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", CLEAN_RECORDS + DUPLICATE_RECORDS + CONTAMINATED_RECORDS),
        ("near_duplicates", CLEAN_RECORDS + CONTAMINATED_RECORDS),
        ("decontamination", CLEAN_RECORDS),
    ],
)
def test_each_filter_stage_removes_only_targeted_records(outputs, name, kept):
    assert_same_multiset(
        outputs[name].collect(),
        [(*row, *["own"] * len(CONFLICTING_COLUMNS)) for row in kept],
    )


def test_mixing_upsamples_documents_and_sharding_assigns_each_copy_a_slot(outputs):
    mixed_df = outputs["mixing"]
    sharded_df = outputs["sharding"]
    assert mixed_df.columns == outputs["quality_rules"].columns
    copy_counts = Counter(row[:4] for row in mixed_df.collect())
    assert copy_counts == dict.fromkeys(CLEAN_RECORDS[:-1], 2) | {CLEAN_RECORDS[-1]: 1}
    assert_same_multiset(
        sharded_df.drop("shard", "slot").collect(), mixed_df.drop("shard").collect()
    )
    assignments = sharded_df.select("shard", "slot").collect()
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert_same_multiset(
        assignments,
        [(shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])],
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, []))
    assert sharded_df.collect() == [] and sharded_df.columns[-2:] == ["shard", "slot"]
