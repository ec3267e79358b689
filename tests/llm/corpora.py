"""Small synthetic test corpora and reference tokenization helpers."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.helpers import make_df

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tas ol un pe dri sé zü ban".split()
_FUNCTION_WORDS = "the of and to in is that it".split()


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words and real function words, with occasional newlines."""
    rng = random.Random(seed)
    parts = []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE école İstanbul Kelvin straße",
    "no break line\x85next \x00 nul \x1f \U0001f332\U0001f332 é",
    "a a a a a a a a a a a a",
    "same line\r\nsame line\r\nsame line\n\n \nsame line",
    "#*$%&|<> !!! ...",
    "x" * 70_000,
    generate_prose("long", 30_000),
]


def make_edge_case_records(first_id=9000):
    """Return `(doc_id, text)` rows: edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    records = list(enumerate(EDGE_CASE_TEXTS, start=first_id))
    duplicate_record = (first_id + 100, generate_prose("repeated", 80))
    return [
        *records,
        duplicate_record,
        duplicate_record,
        (first_id + 100, generate_prose("other", 70)),
        (None, generate_prose("unnamed", 90)),
        (None, None),
        (-5, generate_prose("negative", 60)),
    ]


def documents(spark, records, *extra_columns):
    """Build a `(doc_id, text)` DataFrame with at most three partitions.

    `extra_columns` are added as constant columns to test for name collisions.
    """
    docs_df = make_df(spark, "doc_id long, text string", records).coalesce(3)
    return docs_df.select("*", *(F.lit("own").alias(name) for name in extra_columns))


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_same_multiset(actual, expected):
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return re.search("Python|Pandas|Arrow", get_physical_plan(df)) is not None
