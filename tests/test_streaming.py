"""Tests for streaming jobs with late data, duplicate delivery and crash recovery."""

from contextlib import suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from peerfence.operators.facts import numeric_facts
from peerfence.plans import upkeep
from peerfence.plans.baseline import Baseline
from peerfence.plans.detection import Detection
from peerfence.plans.upkeep import IncrementalGraph, IncrementalOutliers
from peerfence.sources.batched import BatchedTable
from peerfence.sources.tables import SCHEMAS
from peerfence.staging import TASK_ROWS_SETTING
from peerfence.streaming.alerts import ChangeAlerts, EditorBursts, HourlyOutlierRate
from peerfence.streaming.dump_facts import DumpFacts
from peerfence.streaming.jumps import ValueJumps
from peerfence.streaming.profiles import IncrementalProfiles
from tests.helpers import (
    ONTOLOGY,
    RESOURCE,
    XSD,
    graph,
    number,
    rows,
    make_df,
    towns,
    typed,
)

START_TIME = datetime(2024, 3, 4, tzinfo=timezone.utc)


def change(change_id, offset_minutes, triple, op="add"):
    return (
        change_id,
        START_TIME + timedelta(minutes=offset_minutes),
        START_TIME,
        7,
        op,
        *triple,
    )


def elevation(change_id, offset_minutes, value, town="Town_1"):
    return change(change_id, offset_minutes, number(town, "elevation", value))


def create_changes_df(spark, *changes):
    return make_df(spark, SCHEMAS["triple_changes"], changes)


@pytest.fixture(scope="module")
def partitioning_spark(spark):
    """Return a session that partitions stored folders with as few as two rows."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1")
    return session


@pytest.fixture(scope="module")
def baseline(spark, crowded_spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("baseline"))
    Baseline.save(Detection.of(graph(crowded_spark, towns(range(1, 12)))), folder)
    return Baseline.load(spark, folder)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def test_out_of_order_add_does_not_restore_deleted_triple(spark, folder):
    deleted = typed("a", "Town")
    retained = typed("a", "Place")
    store = IncrementalGraph(spark, folder)
    store.initialise(graph(spark, [deleted, retained, retained]))
    store.merge(
        0,
        create_changes_df(
            spark, change(1, 10, deleted, "delete"), change(2, 0, retained, "DELETE")
        ),
    )
    store.merge(1, create_changes_df(spark, change(3, 5, deleted)))
    store.merge(1, create_changes_df(spark, change(3, 5, deleted)))
    assert rows(store.triples()) == [(*retained, None)]
    assert rows(store.invalid_changes.read(), "change_id") == [(2,)]


def test_incremental_outliers_update_when_peers_change(spark, crowded_spark, folder):
    store = IncrementalOutliers(crowded_spark, folder)
    store.initialise(graph(spark, towns([*range(1, 12), 25, -900])))
    deletion = change(9, 0, number("Town_13", "elevation", -900), "delete")
    batch_df = create_changes_df(
        spark,
        deletion,
        *(elevation(n, 0, v) for n, v in enumerate([20, 21, 22, 23, 900])),
    )
    store.merge(0, batch_df)

    reopened = IncrementalOutliers(spark, folder)
    reopened.merge(0, batch_df)
    assert rows(reopened.read(), "subject", "lexical") == [("Town_1", "900")]
    statuses = dict(rows(reopened.changes_since_release(), "lexical", "status"))
    assert statuses == {"25": "cleared", "-900": "deleted", "900": "new"}


def test_redelivered_change_raises_one_alert(spark, baseline, folder, inbox):
    job = ChangeAlerts(spark, folder, baseline)
    invalid_change = change(4, 0, number("Town_1", "elevation", 900), op="clear")
    first_df = create_changes_df(
        spark, elevation(1, 0, 900), elevation(2, 0, 5), elevation(3, 0, 900, "Nowhere")
    )
    second_df = create_changes_df(
        spark, elevation(1, 0, 900), elevation(5, -9000, 900), invalid_change
    )
    assert rows(job.backfill([first_df, second_df], inbox), "change_id") == [(1,), (5,)]
    assert rows(job.invalid_changes.read(), "change_id") == [(4,)]


def test_batch_replayed_after_crash_is_counted_once(spark, baseline, folder, inbox):
    class CrashingJob(HourlyOutlierRate):
        def apply(self, batch_df, batch_no):
            super().apply(batch_df, batch_no)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        CrashingJob(spark, folder, baseline).backfill(
            [create_changes_df(spark, elevation(1, 0, 900))], inbox
        )
    next_batch_df = create_changes_df(
        spark, elevation(1, 0, 900), elevation(2, 59, 5), elevation(3, 60, 5, "Nowhere")
    )
    hourly_df = HourlyOutlierRate(spark, folder, baseline).backfill(
        [next_batch_df], inbox
    )
    counts_df = hourly_df.selectExpr(
        "hour(hour_start)", "n_adds", "n_tested", "n_alerts", "alert_rate"
    )
    assert rows(counts_df) == [(0, 2, 2, 1, 0.5), (1, 1, 0, 0, None)]


def test_late_alert_merges_two_bursts(
    spark, partitioning_spark, baseline, folder, inbox
):
    job = EditorBursts(partitioning_spark, folder, baseline)
    initial_df = create_changes_df(
        spark, elevation(1, -500, 900), elevation(2, 0, 900), elevation(3, 120, 900)
    )
    assert rows(job.backfill([initial_df], inbox), "n_alerts") == [(1,), (1,), (1,)]
    late_df = create_changes_df(spark, elevation(4, 60, 900, "Town_2"))
    assert rows(job.backfill([late_df], inbox), "n_alerts", "n_subjects") == [
        (1, 1),
        (3, 2),
    ]


def test_late_add_corrects_subsequent_jump(spark, partitioning_spark, folder, inbox):
    job = ValueJumps(partitioning_spark, folder)
    job.initialise(numeric_facts(graph(spark, towns([10]))))
    jumps_df = job.backfill(
        [create_changes_df(spark, elevation(1, 20, 100), elevation(2, 30, -100))], inbox
    )
    assert rows(jumps_df, "change_id", "previous_value") == [(1, 10.0), (2, 100.0)]
    jumps_df = job.backfill(
        [create_changes_df(spark, elevation(3, 10, 50), elevation(4, 25, 90))], inbox
    )
    assert rows(jumps_df, "change_id", "previous_value") == [(2, 90.0)]


def test_token_is_retained_until_last_source_triple_is_deleted(
    spark, partitioning_spark, folder, inbox
):
    triple = typed("a", "Town")
    same_token_triple = typed("elsewhere/a", "Town")
    job = IncrementalProfiles(partitioning_spark, folder)
    job.initialise(graph(spark, [triple, same_token_triple]))
    profiles_df = job.backfill(
        [create_changes_df(spark, change(1, 0, triple, "delete"))], inbox
    )
    assert rows(profiles_df) == [("a", "Town", "Town", False)]
    profiles_df = job.backfill(
        [create_changes_df(spark, change(2, 0, same_token_triple, "delete"))], inbox
    )
    assert rows(profiles_df) == [("a", "Town", "", True)]


def test_fact_counts_accumulate_across_files(spark, folder, inbox):
    line = f'<{RESOURCE}a> <{ONTOLOGY}height> "2"^^<{XSD}double> .'
    # The second line is intentionally truncated.
    file_dfs = [
        make_df(spark, "line_text string", [(line,), (text,)])
        for text in (line, line[:9])
    ]
    job = DumpFacts(spark, folder)
    assert rows(job.backfill(file_dfs, inbox)) == [("a", "height", "2", 2.0, 3)]
    assert rows(job.malformed_lines.read(), "line_text") == [(line[:9],)]


def test_incremental_outliers_match_full_run_and_refit_only_changed_groups(
    spark, folder, monkeypatch
):
    refitted_groups = []
    original_group_fences = upkeep.group_fences

    def spy_group_fences(facts_df, *args):
        refitted_groups.append(set(rows(facts_df, "cohort_id", "property")))
        return original_group_fences(facts_df, *args)

    monkeypatch.setattr(upkeep, "group_fences", spy_group_fences)
    triples = {*towns([*range(1, 24), 90]), *towns([*range(1, 12), 70], "Peak")}
    triples.add(number("Town_2", "area", 5))
    store = IncrementalOutliers(spark, folder)
    store.initialise(graph(spark, list(triples)))
    value_edit = [number("Town_3", "elevation", 3), number("Town_3", "elevation", -80)]
    cohort_split = [typed(f"Town_{index}", "Port") for index in range(13, 25)]
    cohort_rename = [typed("Town_1", "Town")]
    for batch_no, toggled in enumerate([value_edit, cohort_split, cohort_rename]):
        changes = [
            change(
                100 * batch_no + n,
                batch_no,
                triple,
                "delete" if triple in triples else "add",
            )
            for n, triple in enumerate(toggled)
        ]
        store.merge(batch_no, create_changes_df(spark, *changes))
        triples ^= set(toggled)
        expected_df = Detection.of(graph(spark, list(triples))).outliers
        assert rows(store.read()) == rows(expected_df, *store.read().columns)
    assert refitted_groups == [
        {("Town_1", "elevation")},
        {("Town_1", "elevation"), ("Town_13", "elevation")},
        {("Town_10", "elevation"), ("Town_10", "area")},
    ]


def test_only_changed_facts_are_looked_up_for_skewed_subject(
    spark, folder, monkeypatch
):
    lookup_row_counts = []
    original_apply_changes = upkeep.apply_changes

    def spy_apply_changes(triples_df, *args):
        lookup_row_counts.append(triples_df.count())
        return original_apply_changes(triples_df, *args)

    monkeypatch.setattr(upkeep, "apply_changes", spy_apply_changes)
    skewed_triples = [number("Town_1", "depth", value) for value in range(200)]
    store = IncrementalOutliers(spark, folder)
    store.initialise(graph(spark, [*towns([1]), *skewed_triples]))
    outlier = number("Town_1", "depth", 900)
    store.merge(
        0,
        create_changes_df(
            spark, change(1, 0, skewed_triples[7], "delete"), change(2, 0, outlier)
        ),
    )
    assert rows(store.read(), "lexical") == [("900",)]
    assert sum(lookup_row_counts) == 1


def test_facts_and_profiles_are_retained_while_a_source_triple_exists(spark, folder):
    same_fact_triple = number("Town_14", "elevation", 90, "integer")
    triples = {*towns([*range(1, 14), 90]), same_fact_triple, typed("Zell", "Town")}
    store = IncrementalOutliers(spark, folder)
    store.initialise(graph(spark, list(triples)))
    toggled = [
        same_fact_triple,
        number("Town_1", "elevation", 1),
        number("Zell", "elevation", -70),
    ]
    changes = [
        change(n, 0, t, "delete" if t in triples else "add")
        for n, t in enumerate(toggled)
    ]
    store.merge(
        0,
        create_changes_df(
            spark, *changes, change(9, 0, number("Town_2", "area", 1), "delete")
        ),
    )
    expected_df = Detection.of(graph(spark, list(triples ^ set(toggled)))).outliers
    assert rows(store.read()) == rows(expected_df, *store.read().columns)
    assert rows(expected_df, "subject", "cohort_id") == [
        ("Town_14", "Town_10"),
        ("Zell", "Town_10"),
    ]


def test_release_is_scanned_only_to_store_it_sorted_by_predicate(crowded_spark, folder):
    triples = towns(range(5))
    rows_read = crowded_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = graph(crowded_spark, triples)
    IncrementalOutliers(crowded_spark, folder).initialise(
        source_df.mapInArrow(count_rows, source_df.schema)
    )
    assert rows_read.value == 2 * len(triples)
    files = Path(folder, "graph", "release").rglob("*.parquet")
    predicates_per_file = [
        pq.read_table(path)["predicate"].to_pylist() for path in files
    ]
    assert predicates_per_file and all(
        values == sorted(values) for values in predicates_per_file
    )


def test_statuses_handle_edge_cases_without_reading_unchanged_facts(spark, folder):
    triples = towns([*range(1, 21), 700, 800, 900])
    restored = number("Town_21", "elevation", 700)
    deleted = number("Town_22", "elevation", 800)
    # Synthetic edge cases: a null subject, a null object and duplicate rows.
    edge_cases = [(None, *deleted[1:]), (*deleted[:2], None, *deleted[3:]), deleted]
    store = IncrementalOutliers(spark, folder)
    store.initialise(graph(spark, [*triples, *edge_cases]))
    triples_to_delete = [restored, typed("Town_23", "Town"), *edge_cases]
    deletes = [
        change(n, 0, triple, "delete") for n, triple in enumerate(triples_to_delete)
    ]
    store.merge(0, create_changes_df(spark, *deletes, *deletes))
    store.merge(1, create_changes_df(spark, change(9, 1, restored)))
    store.merge(2, create_changes_df(spark))
    changes_df = store.changes_since_release()
    statuses = dict(rows(changes_df, "lexical", "status"))
    assert statuses == {"700": "kept", "800": "deleted", "900": "cleared"}
    assert not any("/facts/initial/" in path for path in changes_df.inputFiles())


def retry_with_failure_after_each_write(func, *args):
    """Retry `func` until it completes, injecting a failure after each new batch write to a table."""
    original_add = BatchedTable.add

    def add_then_fail(table, batch_no, batch_df):
        is_new = not table.has(batch_no)
        result = original_add(table, batch_no, batch_df)
        if is_new:
            raise InterruptedError
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchedTable, "add", add_then_fail)
        while True:
            with suppress(InterruptedError):
                return func(*args)


@pytest.mark.parametrize(
    ("kind", "columns", "expected"),
    [
        (ChangeAlerts, ["change_id"], [(1,), (2,)]),
        (HourlyOutlierRate, ["n_adds", "n_alerts"], [(3, 2)]),
        (EditorBursts, ["n_alerts"], [(2,)]),
        (ValueJumps, ["change_id"], [(3,)]),
        (IncrementalProfiles, ["new_tokens"], [("Port Town",)]),
    ],
)
def test_job_recovers_from_failures_between_writes(
    spark, baseline, folder, kind, columns, expected
):
    job = kind(
        spark,
        folder,
        *([] if kind in (ValueJumps, IncrementalProfiles) else [baseline]),
    )
    job.apply(
        create_changes_df(
            spark, elevation(1, 0, 900), change(8, 0, typed("a", "Town"))
        ),
        0,
    )
    next_changes = [elevation(1, 0, 900), elevation(2, 5, 800), elevation(3, 9, 5)]
    retry_with_failure_after_each_write(
        job.apply,
        create_changes_df(spark, *next_changes, change(9, 0, typed("a", "Port"))),
        1,
    )
    assert rows(job.result(), *columns) == expected


def test_dump_facts_recover_from_failures_between_writes(spark, folder):
    line = f'<{RESOURCE}a> <{ONTOLOGY}height> "2"^^<{XSD}double> .'
    # The second line is intentionally truncated.
    lines_df = make_df(
        spark, "file_name string, line_text string", [("a", line), ("a", line[:9])]
    )
    job = DumpFacts(spark, folder)
    retry_with_failure_after_each_write(job.apply, lines_df, 0)
    assert (
        rows(job.result(), "n_lines") == [(1,)]
        and job.malformed_lines.read().count() == 1
    )


def test_incremental_outliers_recover_from_failures_between_writes(spark, folder):
    store = IncrementalOutliers(spark, folder)
    store.initialise(graph(spark, towns(range(1, 12))))
    batch_df = create_changes_df(
        spark, change(1, 0, typed("Alt", "Town")), elevation(2, 0, 900, "Alt")
    )
    retry_with_failure_after_each_write(store.merge, 0, batch_df)
    assert rows(store.read(), "subject", "cohort_id") == [("Alt", "Alt")]


def test_batch_reads_only_matching_ledger_date_partitions(
    spark, partitioning_spark, baseline, folder, monkeypatch
):
    job = ChangeAlerts(partitioning_spark, folder, baseline)
    job.apply(
        create_changes_df(
            spark, *(elevation(day, 24 * 60 * day, 900) for day in range(40))
        ),
        0,
    )
    loaded_paths = []
    original_load = BatchedTable._load

    def spy_load(table, paths):
        loaded_paths.extend(path for path in paths if "/v000000-" in path)
        return original_load(table, paths)

    monkeypatch.setattr(BatchedTable, "_load", spy_load)
    new_alerts_df = job.raise_alerts(
        create_changes_df(spark, elevation(0, 0, 900), elevation(50, 1, 900)), 1
    )
    assert rows(new_alerts_df, "change_id") == [(50,)]
    assert len(loaded_paths) == 2 and all("/part=" in path for path in loaded_paths)
