"""Encode profiles numerically, using feature hashing or a fitted vocabulary."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators.joins import lookup_join
from peerfence.operators.ordering import with_preceding_aggregate
from peerfence.sources.versions import VersionStore

DEFAULT_NUM_FEATURES = 1_048_576
DEFAULT_VOCAB_SIZE = 100_000_000


def with_hashed_features(
    profiles: DataFrame, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Hash `tokens` into a sparse vector `features`, with indices `slots` and values `slot_counts`.

    A token's slot is its MurmurHash3 modulo `num_features`, so nothing has to be fitted or stored.
    """
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    vector = F.unwrap_udt("features")
    return hasher.transform(profiles).withColumns(
        {
            "slots": vector["indices"],
            "slot_counts": vector["values"].cast("array<bigint>"),
        }
    )


def token_counts(profiles: DataFrame) -> DataFrame:
    """Return `(token, n_subjects)` by summing `n_subjects` per token over distinct profiles."""
    postings = profiles.selectExpr("explode(tokens) AS token", "n_subjects")
    return postings.groupBy("token").agg(F.expr("sum(n_subjects) AS n_subjects"))


def fit_vocabulary(
    profiles: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: int = 1
) -> DataFrame:
    """Return `(token, token_index, n_subjects)` for tokens found in at least `min_df` subjects.

    Indices start at 0 in descending frequency order, with ties broken by token, so fitting is
    deterministic. The vocabulary remains a distributed DataFrame regardless of its size.
    """
    counts = token_counts(profiles).filter(f"n_subjects >= {min_df}")
    ranked = with_preceding_aggregate(
        counts, "position", "sum", "1", [], [F.desc("n_subjects"), "token"]
    )
    return ranked.filter(f"position < {vocab_size}").selectExpr(
        "token", "CAST(position AS INT) AS token_index", "n_subjects"
    )


def save_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Save a new vocabulary version to `path`. Old ones are kept, as running jobs may use them."""
    with VersionStore(vocabulary.sparkSession, path).writing() as version:
        vocabulary.write.parquet(version.path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest vocabulary saved to `path` by any application."""
    return spark.read.parquet(VersionStore(spark, path).current())


def encode_with_vocabulary(profiles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace `tokens` with sorted vocabulary `indices` and an out-of-vocabulary count `n_unknown`.

    The remaining columns must uniquely identify each row.
    """
    key_cols = [name for name in profiles.columns if name != "tokens"]
    postings = profiles.selectExpr(*key_cols, "explode(tokens) AS token")
    return (
        lookup_join(
            postings, vocabulary.select("token", "token_index"), ["token"], "left"
        )
        .groupBy(*key_cols)
        .agg(
            F.expr("sort_array(collect_list(token_index)) AS indices"),
            F.expr("count_if(token_index IS NULL) AS n_unknown"),
        )
    )
