"""Tests for the end-to-end batch job and its CLI."""

from functools import partial

import pytest

from peerfence.cli import main
from peerfence.operators import quartiles
from peerfence.operators.methods import EXACT
from peerfence.plans import job
from peerfence.plans.job import JobOptions, OptionError, run_job
from peerfence.queries import catalogue
from peerfence.settings import EXAMPLE_TERMS, FenceRule
from peerfence.sources.ntriples import write_ntriples
from peerfence.sources.publishing import Draft, publishing
from peerfence.sources.reports import read_report, write_report
from peerfence.staging import TASK_ROWS_SETTING, run_concurrently
from tests.helpers import RESOURCE, XSD, graph, hypernym, number, rows, make_df, towns

EXPECTED_REPORT = [("(Town_11,elevation,19)",)]
OPTIONS = {"method": "exact", "threshold": 0.6, "size_limit": 10, "partitions": 3}


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture(scope="module")
def dump(spark, tmp_path_factory):
    dump_dir = tmp_path_factory.mktemp("input") / "dump"
    triples = [*towns([*range(1, 11), 19]), number("Town_1", "elevation", "1,000")]
    write_ntriples(graph(spark, triples), str(dump_dir))
    # Add a deliberately truncated line.
    (dump_dir / "broken.nt").write_text("<http://kg.exa\n")
    return str(dump_dir)


@pytest.mark.parametrize(
    ("method", "threshold"), [("hashing", 0.45), ("vocabulary", 0.45)]
)
def test_job_reports_outliers_and_quarantines_bad_records(
    spark, dump, tmp_path, method, threshold
):
    output = str(tmp_path / "output")
    run_job(spark, JobOptions(dump, output, method, threshold, 10, 2))
    assert rows(read_report(spark, output)) == EXPECTED_REPORT
    malformed, rejected = (
        f"{output}/{name}" for name in ("malformed_lines", "rejected_numbers")
    )
    assert rows(spark.read.parquet(malformed), "line_text") == [("<http://kg.exa",)]
    assert rows(spark.read.parquet(rejected), "object") == [("1,000",)]


def test_report_is_empty_when_no_group_exceeds_size_limit(spark, dump, tmp_path):
    run_job(spark, JobOptions(dump, str(tmp_path), **{**OPTIONS, "size_limit": 11}))
    assert rows(read_report(spark, str(tmp_path))) == []


def test_shared_reader_parses_input_once_across_runs(
    spark, dump, tmp_path, monkeypatch
):
    parsed_sources, parse_files = [], job.parse_files

    def spy_parse_files(session, source, *args):
        parsed_sources.append(source)
        return parse_files(session, source, *args)

    monkeypatch.setattr(job, "parse_files", spy_parse_files)
    exact = JobOptions(dump, str(tmp_path / "exact"), "exact", 0.6, 10, 2)
    strict = JobOptions(dump, str(tmp_path / "strict"), "exact", 0.6, 11, 2)
    later = JobOptions(dump, str(tmp_path / "later"), "hashing", 0.45, 10, 2)
    with job.shared_reader(spark) as reader:
        run_concurrently(
            spark, *(partial(run_job, spark, o, reader=reader) for o in (exact, strict))
        )
        run_job(spark, later, reader=reader)
    assert parsed_sources == [dump]
    for options, expected in (
        (exact, EXPECTED_REPORT),
        (strict, []),
        (later, EXPECTED_REPORT),
    ):
        assert rows(read_report(spark, options.output)) == expected
        for name in ("malformed_lines", "rejected_numbers"):
            assert spark.read.parquet(f"{options.output}/{name}").count() == 1


def test_shared_reader_skips_counting_group_sizes(spark, tmp_path, monkeypatch):
    # Two profiles form one ten-subject cohort. Only Port_1's second value puts it over size_limit.
    triples = [
        *towns(range(1, 6)),
        *towns(range(6, 11), "Port"),
        number("Port_1", "elevation", 19),
    ]
    triples += [
        hypernym(f"{kind}_{n}", "Place")
        for kind in ("Town", "Port")
        for n in range(1, 6)
    ]
    untyped = [number("Register", "elevation", value) for value in range(30)]
    for subdir in "ab":
        write_ntriples(graph(spark, triples + untyped), str(tmp_path / subdir))
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "20")
    monkeypatch.delattr(quartiles, "_rank_by_size")
    with job.shared_reader(session) as reader:
        parsed_dump = reader(session, f"{tmp_path}/*", EXAMPLE_TERMS, 1)
        outliers_df = parsed_dump.detection(EXACT, FenceRule(size_limit=10)).outliers
        assert rows(outliers_df, "subject", "lexical", "n") == [("Port_1", "19", 11)]
        empty_detection = parsed_dump.detection(EXACT, FenceRule(size_limit=15))
        assert (
            empty_detection.outliers.inputFiles() == []
            and rows(empty_detection.outliers) == []
        )
        assert empty_detection.outliers.dtypes == outliers_df.dtypes
        assert empty_detection.cohort_facts.count() == 11


def test_shared_dump_without_facts_has_no_outliers(spark, tmp_path):
    (tmp_path / "empty.nt").write_text("# nothing\n")
    with job.shared_reader(spark) as reader:
        parsed_dump = reader(spark, str(tmp_path), EXAMPLE_TERMS, 1)
        assert (
            rows(parsed_dump.detection(EXACT, FenceRule(size_limit=0)).outliers) == []
        )


def test_failed_job_preserves_previous_report_until_rerun_succeeds(
    spark, dump, tmp_path
):
    options = JobOptions(dump, str(tmp_path), **OPTIONS)
    (tmp_path / "notes.txt").write_text("not the job's")
    old_df = make_df(
        spark, "subject string, property string, lexical string", [("old", "old", "0")]
    )
    with publishing(spark, options.output) as draft:
        write_report(old_df, draft)

    for fail_after in ("malformed_lines", "report"):

        def inject_failure(step, fail_after=fail_after):
            if step == fail_after:
                raise SimulatedJobFailure

        with pytest.raises(SimulatedJobFailure):
            run_job(spark, options, after_step=inject_failure)
        assert rows(read_report(spark, options.output)) == [("(old,old,0)",)]

    run_job(spark, options)
    assert rows(read_report(spark, options.output)) == EXPECTED_REPORT
    assert (tmp_path / "notes.txt").read_text() == "not the job's"


def test_failure_during_quarantine_writes_skips_detection(
    spark, dump, tmp_path, monkeypatch
):
    detection_calls = []
    monkeypatch.setattr(job.Detection, "outliers", property(detection_calls.append))

    def inject_failure(step):
        if step == "rejected_numbers":
            raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        run_job(
            spark, JobOptions(dump, str(tmp_path), **OPTIONS), after_step=inject_failure
        )
    assert detection_calls == []


def test_bad_records_are_quarantined_without_scanning_evidence(spark, tmp_path):
    # Synthetic data: duplicate, empty and malformed lines, and a hypernym with a numeric datatype.
    lines = [
        f'<{RESOURCE}a> <p/height> "2"^^<{XSD}double> .',
        f'<{RESOURCE}a> <p/height> ""^^<{XSD}double> .',
        f'<{RESOURCE}a> <{EXAMPLE_TERMS.hypernym_predicate}> "x"^^<{XSD}double> .',
        f'<{RESOURCE}a> <{EXAMPLE_TERMS.hypernym_predicate}> "y" .',
        "",
        "<cut",
    ]
    (tmp_path / "odd.nt").write_text("\n".join(lines * 2))
    original_conf = spark.conf.getAll
    parsed_dump = job.read_dump(spark, str(tmp_path), EXAMPLE_TERMS, 1)
    assert spark.conf.getAll == original_conf
    assert rows(parsed_dump.evidence.facts) == [("a", "height", "2", 2.0)]
    assert rows(parsed_dump.evidence.eligible, "tokens") == [
        (["xhypernym", "yhypernym"],)
    ]
    assert rows(parsed_dump.rejected_numbers, "object", "n_rows") == [("", 2), ("x", 2)]
    assert parsed_dump.malformed_lines.columns == ["file_name", "line_text"]
    assert rows(parsed_dump.malformed_lines, "line_text") == [("<cut",)] * 2
    for quarantined_df in (parsed_dump.malformed_lines, parsed_dump.rejected_numbers):
        plan = quarantined_df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(section" in plan


def test_files_without_statements_return_empty_results(spark, tmp_path):
    (tmp_path / "empty.nt").write_text("# nothing\n")
    parsed_dump = job.read_dump(spark, str(tmp_path), EXAMPLE_TERMS, 1)
    for df in (
        parsed_dump.evidence.facts,
        parsed_dump.malformed_lines,
        parsed_dump.rejected_numbers,
    ):
        assert rows(df) == []


def test_rerun_after_partial_publish_leaves_no_stale_output(spark, dump, tmp_path):
    options = JobOptions(dump, str(tmp_path), **OPTIONS)
    stale_df = spark.range(0, 12, 1, 12).selectExpr(
        "'stale' subject", "'p' property", "id lexical"
    )
    with publishing(spark, options.output) as draft:
        write_report(stale_df, draft)
        draft.write("outliers", stale_df)
    original_put_in_place = Draft._put_in_place

    def fail_after_report(draft, name, target):
        original_put_in_place(draft, name, target)
        if name == "report":
            raise SimulatedJobFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Draft, "_put_in_place", fail_after_report)
        run_job(spark, options)
    assert not list(tmp_path.rglob("_SUCCESS"))
    with pytest.raises(FileNotFoundError):
        read_report(spark, options.output)

    run_job(spark, options)
    part_contents = [path.read_text() for path in (tmp_path / "report").glob("part-*")]
    assert "".join(part_contents) == EXPECTED_REPORT[0][0] + "\n"
    assert not any(
        b"stale" in path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert list(tmp_path.rglob("_*")) == [tmp_path / "_SUCCESS"]
    assert rows(spark.read.parquet(f"{tmp_path}/outliers"), "subject") == [("Town_11",)]


def test_report_replaces_line_breaks_with_spaces(spark, tmp_path):
    fact_df = make_df(
        spark, "subject string, property string, lexical string", [("a", "b", "19\r\n")]
    )
    with publishing(spark, str(tmp_path)) as draft:
        write_report(fact_df, draft)
    assert rows(read_report(spark, str(tmp_path))) == [("(a,b,19  )",)]


@pytest.mark.parametrize(
    "change",
    [
        {"method": "other"},
        {"threshold": None},
        {"threshold": 1.5},
        {"size_limit": -1},
        {"partitions": 0},
        {"output": ""},
    ],
)
def test_rejects_invalid_options(change):
    with pytest.raises(OptionError):
        JobOptions(**{"input": "in", "output": "out", **OPTIONS, **change})


def test_cli_rejects_missing_options_before_writing(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--input", "in", "--output", str(tmp_path / "out"), "--method", "exact"])
    assert (
        "missing option: threshold, size_limit, partitions" in capsys.readouterr().err
    )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "content", ['{"type_namespaces": "http://e/"}', '{"other": 1}', "{"]
)
def test_cli_rejects_invalid_terms_file(tmp_path, capsys, content):
    (tmp_path / "terms.json").write_text(content)
    with pytest.raises(SystemExit):
        main(["--terms", str(tmp_path / "terms.json")])
    assert "argument --terms" in capsys.readouterr().err


def test_cli_detects_outliers_in_dbpedia_dump(spark, tmp_path, capsys):
    # The towns are synthetic test data.
    lines = [
        f"<http://dbpedia.org/resource/Town_{index}> {predicate_object} ."
        for index, elevation in enumerate([*range(1, 11), 19], start=1)
        for predicate_object in (
            "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://dbpedia.org/ontology/Town>",
            f'<http://dbpedia.org/ontology/elevation> "{elevation}"'
            "^^<http://www.w3.org/2001/XMLSchema#integer>",
        )
    ]
    (tmp_path / "towns.nt").write_text("\n".join(lines))
    path_args = [
        "--input",
        str(tmp_path / "towns.nt"),
        "--output",
        str(tmp_path / "out"),
    ]
    options = (
        "--method exact --threshold 0.6 --size-limit 10 --partitions 1 --terms dbpedia"
    )
    main(path_args + options.split())
    assert capsys.readouterr().out.startswith("1 outliers")
    assert rows(read_report(spark, str(tmp_path / "out"))) == EXPECTED_REPORT


def test_catalogue_runs_query_by_name(spark, tmp_path):
    graph(spark, towns([7])).write.parquet(str(tmp_path / "triples.parquet"))
    catalogue.main(["numeric_facts", str(tmp_path), str(tmp_path / "facts")])
    assert rows(spark.read.parquet(str(tmp_path / "facts"))) == [
        ("Town_1", "elevation", "7", 7.0)
    ]
