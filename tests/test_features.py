"""Tests for feature hashing, vocabulary encoding and MinHash."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.ml.feature import MinHashLSH

from peerfence.functions.minhash import DEFAULT_SEED, minhash_signature
from peerfence.operators import features
from peerfence.operators.methods import Hashing
from peerfence.operators.similarity import find_neighbour_pairs
from peerfence.queries.inputs import MODEL_DIR_SETTING, get_vocabulary_folder
from tests.helpers import (
    assert_same_rows,
    graph,
    make_profile_df,
    random_token_sets,
    rows,
    make_subject_df,
    towns,
)


def test_tokens_hash_to_expected_murmur3_slots(spark):
    subjects_df = make_subject_df(spark, {"s": {"Product", "Agent", "Person"}})
    assert rows(features.with_hashed_features(subjects_df), "slots") == [
        ([44081, 117428, 397981],)
    ]
    assert rows(
        features.with_hashed_features(subjects_df, 1), "slots", "slot_counts"
    ) == [([0], [3])]


@pytest.mark.parametrize(("n_tables", "seed"), [(3, DEFAULT_SEED), (40, -7)])
def test_minhash_signatures_match_spark_ml(spark, n_tables, seed):
    hashed_df = features.with_hashed_features(
        make_subject_df(spark, random_token_sets(1))
    )
    lsh = MinHashLSH(
        inputCol="features", outputCol="theirs", numHashTables=n_tables, seed=seed
    )
    result_df = (
        lsh.fit(hashed_df)
        .transform(hashed_df)
        .withColumn("ours", minhash_signature("slots", n_tables, seed))
    )
    for row in result_df.collect():
        assert row.ours == [vector[0] for vector in row.theirs]


def test_hashed_neighbours_match_spark_ml_approx_similarity_join(spark):
    profiles_df = make_profile_df(spark, random_token_sets(2))
    hashed_df = features.with_hashed_features(profiles_df)
    lsh = MinHashLSH(inputCol="features", numHashTables=3, seed=DEFAULT_SEED).fit(
        hashed_df
    )
    expected_df = lsh.approxSimilarityJoin(hashed_df, hashed_df, 0.45)
    result_df = find_neighbour_pairs(profiles_df, Hashing()).selectExpr(
        "id1", "id2", "1 - jaccard"
    )
    assert_same_rows(
        rows(result_df),
        rows(expected_df, "datasetA.profile_id", "datasetB.profile_id", "distCol"),
    )


def test_vocabulary_is_sorted_by_subject_count_then_code_point(either_spark):
    tilde = "\N{FULLWIDTH TILDE}"
    tree = "\N{EVERGREEN TREE}"
    token_sets = {"1": {"z"}, "2": {"z"}, "3": {"z", "b", "a"}, "4": {"b", tree, tilde}}
    profiles_df = make_profile_df(either_spark, token_sets)

    def get_vocab_tokens(**limits):
        vocabulary = rows(
            features.fit_vocabulary(profiles_df, **limits), "token_index", "token"
        )
        assert [index for index, _ in vocabulary] == list(range(len(vocabulary)))
        return [token for _, token in vocabulary]

    assert get_vocab_tokens() == ["z", "b", "a", tilde, tree]
    assert get_vocab_tokens(vocab_size=3) == ["z", "b", "a"]
    assert get_vocab_tokens(min_df=2) == ["z", "b"]


def test_vocabulary_persists_across_spark_applications(spark, tmp_path):
    graph(spark, [*towns([1, 2]), *towns([3], "Peak")]).write.parquet(
        f"{tmp_path}/triples.parquet"
    )
    settings = {
        MODEL_DIR_SETTING: f"{tmp_path}/models",
        "spark.sql.shuffle.partitions": "1",
    }
    fit_script = (
        "from peerfence.queries.profiles import token_vocabulary;"
        "from peerfence.session import build_session;"
        f"spark = build_session('local[1]', {settings});"
        f"token_vocabulary(spark, {str(tmp_path)!r}); spark.stop()"
    )
    subprocess.run(
        [sys.executable, "-c", fit_script], cwd=Path(__file__).parents[1], check=True
    )

    session = spark.newSession()
    session.conf.set(MODEL_DIR_SETTING, settings[MODEL_DIR_SETTING])
    vocabulary = features.load_vocabulary(
        session, get_vocabulary_folder(session, str(tmp_path))
    )
    subjects_df = make_subject_df(session, {"s": {"Peak", "Unknown"}})
    encoded_df = features.encode_with_vocabulary(subjects_df, vocabulary)
    assert rows(encoded_df) == [("s", [1], 1)]
    assert not any("triples" in path for path in encoded_df.inputFiles())
