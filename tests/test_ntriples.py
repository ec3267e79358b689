"""Tests for reading and writing N-Triples. The malformed lines are synthetic."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerfence.plans.audits import validate_dump
from peerfence.sources.ntriples import (
    MalformedLineError,
    parse_lines,
    read_ntriples,
    write_ntriples,
)
from peerfence.sources.tables import SCHEMAS, TRIPLE_COLUMNS
from peerfence.staging import TASK_ROWS_SETTING
from tests.helpers import assert_same_rows, graph, rows, make_df

S, P, O = "http://e/s", "http://e/p", "http://e/o"
SUBJECT_PREDICATE_PREFIX = f"<{S}> <{P}> "


def literal(text, datatype=None, lang=None):
    return S, P, text, "literal", datatype, lang


VALID_STATEMENTS = {
    SUBJECT_PREDICATE_PREFIX + f"<{O}> .": (S, P, O, "iri", None, None),
    f"<{S}><{P}><{O}>.": (S, P, O, "iri", None, None),
    f" \t<{S}>\t<{P}>  <{O}>\t. \r": (S, P, O, "iri", None, None),
    SUBJECT_PREDICATE_PREFIX
    + '"1.5"^^<http://e/t#double> .': literal("1.5", "http://e/t#double"),
    SUBJECT_PREDICATE_PREFIX
    + r'"a \"b\" ."@en-GB . # c': literal('a "b" .', lang="en-GB"),
    SUBJECT_PREDICATE_PREFIX + '"" .': literal(""),
    SUBJECT_PREDICATE_PREFIX + '"_:b # <no comment>" .': literal("_:b # <no comment>"),
    SUBJECT_PREDICATE_PREFIX
    + '" a\t\N{LINE SEPARATOR} " .': literal(" a\t\N{LINE SEPARATOR} "),
    SUBJECT_PREDICATE_PREFIX + r'"\t\b\n\r\f\'\\" .': literal("\t\b\n\r\f'\\"),
    SUBJECT_PREDICATE_PREFIX
    + r'"\u00e9\U0001F332\uFEFF\u0000" .': literal(
        "\xe9\U0001f332\N{BYTE ORDER MARK}\0"
    ),
    SUBJECT_PREDICATE_PREFIX + r'"\\U0001F332 \u005Cn" .': literal(r"\U0001F332 \n"),
    SUBJECT_PREDICATE_PREFIX
    + r"<http://e/\u0020\u00E9> .": (S, P, "http://e/ \xe9", "iri", None, None),
    f"_:b1 <{P}> _:b2.": ("_:b1", P, "_:b2", "blank", None, None),
    f"_:a.b<{P}>_:\xe9-1.#c": ("_:a.b", P, "_:\xe9-1", "blank", None, None),
}
SKIPPED_LINES = ["", "\r", " \t", "# c", f"  # {SUBJECT_PREDICATE_PREFIX}<{O}> ."]
MALFORMED_LINES = [
    SUBJECT_PREDICATE_PREFIX + '"x"',
    SUBJECT_PREDICATE_PREFIX + ".",
    SUBJECT_PREDICATE_PREFIX + f"<{O}> <{O}> .",
    SUBJECT_PREDICATE_PREFIX + f"<{O}> . " + SUBJECT_PREDICATE_PREFIX + f"<{O}> .",
    SUBJECT_PREDICATE_PREFIX + f"<{O}> ;",
    SUBJECT_PREDICATE_PREFIX + "<http://e/two words> .",
    SUBJECT_PREDICATE_PREFIX + r"<http://e/\n> .",
    SUBJECT_PREDICATE_PREFIX + r'"\q" .',
    SUBJECT_PREDICATE_PREFIX + r'"\u12G4" .',
    SUBJECT_PREDICATE_PREFIX + r'"\uD83C\uDF32" .',
    SUBJECT_PREDICATE_PREFIX + r'"\U00110000" .',
    SUBJECT_PREDICATE_PREFIX + '"a\rb" .',
    SUBJECT_PREDICATE_PREFIX + '"a "b" c" .',
    SUBJECT_PREDICATE_PREFIX + '"x"@ .',
    SUBJECT_PREDICATE_PREFIX + '"x"@en^^<http://e/t> .',
    SUBJECT_PREDICATE_PREFIX + '"7"^^xsd:integer .',
    SUBJECT_PREDICATE_PREFIX + "42 .",
    f'"x" <{P}> <{O}> .',
    f"<{S}> _:p <{O}> .",
    f"_:-b <{P}> <{O}> .",
    "@prefix e: <http://e/> .",
]


def parse(spark, lines):
    parsed_df = parse_lines(
        make_df(spark, "line_text string", [(line,) for line in lines])
    )
    return {row.line_text: row for row in parsed_df.collect()}


@pytest.fixture(scope="module")
def parsed(spark):
    return parse(spark, [*VALID_STATEMENTS, *SKIPPED_LINES, *MALFORMED_LINES])


@pytest.mark.parametrize("line", VALID_STATEMENTS)
def test_parses_valid_statements(parsed, line):
    assert parsed[line].line_kind == "statement"
    assert (
        tuple(parsed[line][name] for name in TRIPLE_COLUMNS) == VALID_STATEMENTS[line]
    )


@pytest.mark.parametrize("line", SKIPPED_LINES + MALFORMED_LINES)
def test_skipped_and_malformed_lines_have_null_triple_columns(parsed, line):
    assert parsed[line].line_kind == (
        "skipped" if line in SKIPPED_LINES else "malformed"
    )
    assert {parsed[line][name] for name in TRIPLE_COLUMNS} == {None}


def test_parses_long_literals_without_truncation(spark):
    unterminated_line = SUBJECT_PREDICATE_PREFIX + '"' + r"ab\"c" * 50_000
    result = parse(spark, [unterminated_line + '" .', unterminated_line])
    assert result[unterminated_line + '" .'].object == 'ab"c' * 50_000
    assert result[unterminated_line].line_kind == "malformed"


@settings(max_examples=4, deadline=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=30, max_size=60, unique=True))
def test_write_read_round_trip(spark, tmp_path_factory, texts):
    triples = [literal(text) for text in texts] + [
        literal(text, lang="de-AT") for text in texts
    ]
    triples += [(S + text, P + text, O + text, "iri", None, None) for text in texts]
    triples += [("_:b", P, "1", "literal", O + text, None) for text in texts]
    output_dir = str(tmp_path_factory.mktemp("export") / "graph")
    write_ntriples(graph(spark, triples), output_dir)
    assert_same_rows(rows(read_ntriples(spark, output_dir)), triples)


def test_malformed_lines_raise_unless_quarantined(spark, tmp_path):
    source = tmp_path / "dump.nt.gz"
    source.write_bytes(
        gzip.compress(
            f"{SUBJECT_PREDICATE_PREFIX}<{O}> .\r\n# c\r\n{SUBJECT_PREDICATE_PREFIX}oops\n".encode()
        )
    )
    with pytest.raises(MalformedLineError, match="oops"):
        read_ntriples(spark, str(source))

    quarantine_dir = str(tmp_path / "quarantine")
    assert rows(read_ntriples(spark, str(source), quarantine_dir)) == [
        (S, P, O, "iri", None, None)
    ]
    [(file_name, text)] = rows(spark.read.parquet(quarantine_dir))
    assert (
        file_name.endswith("dump.nt.gz") and text == SUBJECT_PREDICATE_PREFIX + "oops"
    )


def test_strict_validation_raises_after_quarantining_malformed_lines(spark, tmp_path):
    lines_df = make_df(
        spark, SCHEMAS["dump_lines"], [(1, "a.nt", "# c"), (2, "a.nt", "oops")]
    )
    with pytest.raises(MalformedLineError):
        validate_dump(lines_df, str(tmp_path / "bad"), strict=True)
    assert rows(spark.read.parquet(str(tmp_path / "bad"))) == [(2, "a.nt", "oops")]


def test_deduplication_partition_count_scales_with_dump_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "10000")
    line_expr = (
        f"concat('{SUBJECT_PREDICATE_PREFIX}<', id % 100000, '> .') AS line_text"
    )
    lines_df = session.range(130_000).selectExpr(
        "id AS line_id", "'a.nt' AS file_name", line_expr
    )
    counts_df = validate_dump(lines_df, str(tmp_path / "bad"))
    assert rows(counts_df) == [("a.nt", 130_000, 130_000, 0, 0, 100_000, None)]
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert ", 13), REPARTITION_BY_NUM" in plan
