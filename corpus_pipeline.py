"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix, shard.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Intermediate results are written to Parquet, so losing an
executor only requires recomputing the current stage.

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from peerfence.llm.decontamination import drop_contaminated
from peerfence.llm.jaccard_join import drop_near_duplicates
from peerfence.llm.quality_rules import drop_low_quality
from peerfence.llm.queries import N_SHARDS, read_corpus_table, standard_mix
from peerfence.llm.sharding import assign_shards
from peerfence.session import build_session
from peerfence.staging import stage


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first document per near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with the standard mix, emitting zero, one or two copies of each document."""
    return standard_mix(docs).mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to each row. Copies of a document go to the same shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`.

    Every stage handles nulls in any column, empty and very long texts, and duplicate rows as
    documented by its operator. All columns are passed through regardless of name, except that the
    last stage overwrites `shard` and `slot`. Empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one folder of Parquet files per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    run(build_session(), args.folder).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
