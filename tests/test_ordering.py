"""Tests for order-dependent operators on groups that span multiple partitions."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from peerfence.operators.ordering import with_preceding_aggregate
from peerfence.operators.sessions import with_session_no
from tests.helpers import assert_same_rows, rows, make_df

AGGREGATES = {
    "sum": sum,
    "max": lambda values: max(values, default=None),
    "min": lambda values: min(values, default=None),
}


@pytest.mark.parametrize("function", AGGREGATES)
def test_running_aggregate_carries_across_partitions(crowded_spark, function):
    rng = random.Random(3)
    records = [
        (rng.choice(["hot"] * 8 + ["cold", None]), ts, rng.choice([None, *range(99)]))
        for ts in range(200)
    ]
    events_df = make_df(crowded_spark, "key string, at int, amount int", records)
    result_df = with_preceding_aggregate(
        events_df, "so_far", function, "amount", ["key"], [F.desc("at")]
    )

    def aggregate_preceding(key, ts):
        preceding = [
            amount
            for row_key, row_ts, amount in records
            if row_key == key and row_ts > ts
        ]
        return AGGREGATES[function](
            [amount for amount in preceding if amount is not None]
        )

    assert_same_rows(
        rows(result_df), [(*row, aggregate_preceding(*row[:2])) for row in records]
    )


def test_new_session_starts_only_when_inactivity_exceeds_gap(spark):
    start = datetime(1969, 12, 31, 22, 30, tzinfo=timezone.utc)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    times = [start + hours * hour for hours in (0, 0, 1, 2, 2.5, 9)]
    times[3] += microsecond
    events_df = make_df(
        spark, "id int, who int, at timestamp", [(i, 1, t) for i, t in enumerate(times)]
    )
    sessions = rows(with_session_no(events_df, "who", "at", hour), "id", "session_no")
    assert [session_no for _, session_no in sessions] == [0, 0, 0, 1, 1, 2]
