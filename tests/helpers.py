"""Helpers for building small test tables and comparing results."""

import math
import random

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerfence.operators.profiles import distinct_profiles, with_profile_key
from peerfence.settings import EXAMPLE_TERMS
from peerfence.sources.tables import SCHEMAS, TRIPLE_SCHEMA
from peerfence.staging import TASK_ROWS_SETTING

RESOURCE = "http://kg.example/resource/"
ONTOLOGY = "http://kg.example/ontology/"
XSD = "http://std.example/xsd#"


def with_tiny_tasks(spark):
    """Return a session that treats small groups as large and disables AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "6")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def count_joined_rows(monkeypatch, module):
    """Patch `module.tiled_join` and return a list that records each call's output row count."""
    row_counts, original_join = [], module.tiled_join

    def join_spy(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(module, "tiled_join", join_spy)
    return row_counts


def make_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def make_df(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def graph(spark, triples):
    return make_df(spark, TRIPLE_SCHEMA, triples)


def number(subject, prop, text, datatype="double"):
    return (
        RESOURCE + subject,
        ONTOLOGY + prop,
        str(text),
        "literal",
        XSD + datatype,
        None,
    )


def typed(subject, type_name):
    return (
        RESOURCE + subject,
        EXAMPLE_TERMS.type_predicate,
        ONTOLOGY + type_name,
        "iri",
        None,
        None,
    )


def hypernym(subject, name):
    return (
        RESOURCE + subject,
        EXAMPLE_TERMS.hypernym_predicate,
        RESOURCE + name,
        "iri",
        None,
        None,
    )


def same_as(subject, other):
    return (
        RESOURCE + subject,
        EXAMPLE_TERMS.same_as_predicate,
        RESOURCE + other,
        "iri",
        None,
        None,
    )


def towns(elevations, type_name="Town"):
    """Return type and elevation triples for one subject per elevation (`<type_name>_1`, etc.)."""
    return [
        triple
        for index, elevation in enumerate(elevations, start=1)
        for triple in (
            typed(f"{type_name}_{index}", type_name),
            number(f"{type_name}_{index}", "elevation", elevation),
        )
    ]


def random_token_sets(seed, count=90):
    """Generate token sets by subject: common types plus similar, duplicate, disjoint and large sets."""
    rng = random.Random(seed)
    types = [f"T{index}" for index in range(18)]
    sets = {}
    for index in range(count):
        size = rng.choice([1, 2, 3, 4, 4, 5, 5, 6, 7, 9, 11, 14])
        tokens = set(rng.sample(types[: size + 2], size))
        tokens.update(f"H{rng.randrange(6)}hypernym" for _ in range(rng.randrange(3)))
        sets[f"s{index}"] = frozenset(tokens)
    return {
        **sets,
        "": sets["s1"],
        "\U0001f332": sets["s2"],
        "loner": frozenset({"Unique"}),
    }


def make_subject_df(spark, token_sets):
    records = [(subject, sorted(tokens)) for subject, tokens in token_sets.items()]
    return make_df(spark, "subject string, tokens array<string>", records)


def make_profile_df(spark, token_sets):
    return distinct_profiles(with_profile_key(make_subject_df(spark, token_sets)))


def index_profiles_by_min_subject(token_sets):
    """Return each distinct token set keyed by its lexicographically smallest subject."""
    return {
        min(s for s in token_sets if token_sets[s] == t): t
        for t in set(token_sets.values())
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def similarity(left, right):
    """Return the Jaccard similarity, or 1 if the hypernym sets are equal and non-empty."""
    left_hypernyms, right_hypernyms = (
        {token for token in tokens if "hypernym" in token} for tokens in (left, right)
    )
    return (
        1.0
        if left_hypernyms and left_hypernyms == right_hypernyms
        else jaccard(left, right)
    )


def _row_sort_key(record):
    non_float_key = [repr(value) for value in record if not isinstance(value, float)]
    return non_float_key, [value for value in record if isinstance(value, float)]


def rows(df, *columns):
    """Collect the rows of a DataFrame as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two multisets of tuples are equal within floating-point tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_double = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-12) if is_double else a == b, (
                actual_row,
                expected_row,
            )


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def arrow_to_rows(table):
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, column types and rows."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))
