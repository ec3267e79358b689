"""Gap-based sessionization of events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.joins import lookup_join


def with_session_no(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add a per-key `session_no` that increments after inactivity longer than `gap`.

    Events in the same time slot of length `gap` always share a session. The window runs over slots,
    so its size depends on the time range rather than on the number of events for a hot key.
    """
    gap_micros = gap // timedelta(microseconds=1)
    slotted_events = events.withColumn("instant", F.unix_micros(time_col)).withColumn(
        "slot", F.expr(f"instant - pmod(instant, {gap_micros})")
    )
    over_clause = f"OVER (PARTITION BY {key} ORDER BY slot)"
    slot_sessions = (
        slotted_events.groupBy(key, "slot")
        .agg(F.expr("min(instant) AS earliest"), F.expr("max(instant) AS latest"))
        .selectExpr(
            key,
            "slot",
            f"earliest - lag(latest) {over_clause} > {gap_micros} AS after_pause",
        )
        .selectExpr(key, "slot", f"count_if(after_pause) {over_clause} AS session_no")
    )
    return lookup_join(slotted_events, slot_sessions, [key, "slot"]).select(
        *events.columns, "session_no"
    )
