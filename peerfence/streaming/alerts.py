"""Check streaming changes against fixed baseline fences: alerts, hourly rates and editor bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators.changes import is_valid_change, numeric_inserts
from peerfence.operators.joins import lookup_join
from peerfence.operators.sessions import with_session_no
from peerfence.plans.baseline import Baseline
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources.batched import BatchedTable, KeyedTable, partition_by_day
from peerfence.sources.tables import SCHEMAS
from peerfence.staging import stage
from peerfence.streaming.runner import StreamingJob, append_unseen_changes

_HOURLY_COUNT_COLUMNS = ("n_adds", "n_tested", "n_alerts")
_MICROS_PER_HOUR = 3_600_000_000


class ChangeAlerts(StreamingJob):
    """Appends one alert per change that inserts a numeric value outside its subject's fences."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: Baseline,
        terms: GraphTerms = EXAMPLE_TERMS,
    ):
        super().__init__(spark, folder)
        self._baseline, self._terms = baseline, terms
        self._alerts = BatchedTable(
            spark,
            f"{folder}/alerts",
            "change_id long, changed_at timestamp, editor_id long, subject string, property string,"
            " lexical string, value double, cohort_id string, lower double, upper double",
            partitioning=partition_by_day("changed_at"),
        )
        self.invalid_changes = BatchedTable(
            spark, f"{folder}/invalid_changes", SCHEMAS["triple_changes"]
        )

    def raise_alerts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's alerts, excluding those seen in earlier batches."""
        self.invalid_changes.add(batch_id, batch_df.filter(~is_valid_change()))
        inserts_df = stage(numeric_inserts(batch_df, self._terms))
        outliers_df = self._baseline.check(inserts_df).filter("side IS NOT NULL")
        alerts_df = stage(
            outliers_df.select(*inserts_df.columns, "cohort_id", "lower", "upper")
        )
        return append_unseen_changes(self._alerts, batch_id, alerts_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.raise_alerts(batch_df, batch_id)

    def on_days_of(self, timestamps_df: DataFrame) -> DataFrame:
        """Read the alerts from the daily partitions that cover the given `changed_at` values."""
        return self._alerts.read(near=timestamps_df)

    def result(self) -> DataFrame:
        """Return all alerts so far, each with its change, fact, cohort and violated fences."""
        return self._alerts.read()


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
    return counts.groupBy("hour_start", "property").agg(*sum_exprs)


class HourlyOutlierRate(StreamingJob):
    """Counts numeric inserts, tested inserts and alerts per property and event-time hour (UTC)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: Baseline,
        terms: GraphTerms = EXAMPLE_TERMS,
    ):
        super().__init__(spark, folder)
        self._baseline, self._terms = baseline, terms
        self._adds = BatchedTable(
            spark,
            f"{folder}/adds",
            "change_id long, changed_at timestamp, subject string, property string, value double",
            partitioning=partition_by_day("changed_at"),
        )
        self._hours = BatchedTable(
            spark,
            f"{folder}/hours",
            "hour_start timestamp, property string, n_adds long, n_tested long, n_alerts long",
            fold=_sum_hourly_counts,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_inserts_df = append_unseen_changes(
            self._adds, batch_id, stage(numeric_inserts(batch_df, self._terms))
        )
        micros_expr = "unix_micros(changed_at)"
        counts_df = self._baseline.check(new_inserts_df).selectExpr(
            f"timestamp_micros({micros_expr} - pmod({micros_expr}, {_MICROS_PER_HOUR})) AS hour_start",
            "property",
            "1 AS n_adds",
            "int(n IS NOT NULL) AS n_tested",
            "int(side IS NOT NULL) AS n_alerts",
        )
        self._hours.add(batch_id, _sum_hourly_counts(counts_df))

    def result(self) -> DataFrame:
        """Return `(hour_start, property, n_adds, n_tested, n_alerts, alert_rate)`."""
        return self._hours.read().withColumn(
            "alert_rate", F.try_divide("n_alerts", "n_tested")
        )


class EditorBursts(StreamingJob):
    """Sessionizes each editor's alerts into bursts separated by more than `gap`.

    A late-arriving alert may merge two stored bursts, so each batch recomputes an editor's bursts
    from their earliest new alert onward. Older bursts are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: Baseline,
        gap: timedelta = timedelta(minutes=60),
        terms: GraphTerms = EXAMPLE_TERMS,
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._alerts = ChangeAlerts(spark, folder, baseline, terms)
        self._bursts = KeyedTable(
            spark,
            f"{folder}/bursts",
            "editor_id long, first_at timestamp, last_at timestamp, n_alerts long, n_subjects long",
            ["editor_id", "first_at"],
            group=["editor_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_alerts_df = self._alerts.raise_alerts(batch_df, batch_id).filter(
            "editor_id IS NOT NULL"
        )
        earliest_df = new_alerts_df.groupBy("editor_id").agg(
            F.expr("min(changed_at) AS since")
        )
        stale_bursts_df = stage(
            lookup_join(
                self._bursts.read(batch_id, earliest_df), earliest_df, ["editor_id"]
            ).filter(F.col("last_at") + F.lit(self._gap) >= F.col("since"))
        )
        cutoffs_df = (
            earliest_df.union(stale_bursts_df.select("editor_id", "first_at"))
            .groupBy("editor_id")
            .agg(F.expr("min(since) AS since"))
        )
        span_expr = "explode(array_append(sequence(first_at, last_at, INTERVAL 12 HOURS), last_at))"
        times_df = new_alerts_df.select("changed_at").union(
            stale_bursts_df.selectExpr(span_expr)
        )
        alerts_df = lookup_join(
            self._alerts.on_days_of(times_df), cutoffs_df, ["editor_id"]
        )
        alerts_df = stage(alerts_df.filter("changed_at >= since"))
        bursts_df = (
            with_session_no(alerts_df, "editor_id", "changed_at", self._gap)
            .groupBy("editor_id", "session_no")
            .agg(
                F.expr("min(changed_at) AS first_at"),
                F.expr("max(changed_at) AS last_at"),
                F.expr("count(*) AS n_alerts"),
                F.expr("count(DISTINCT subject) AS n_subjects"),
            )
        )
        self._bursts.replace(batch_id, stale_bursts_df, bursts_df.drop("session_no"))

    def result(self) -> DataFrame:
        """Return `(editor_id, first_at, last_at, n_alerts, n_subjects)`.

        Anonymous edits are excluded.
        """
        return self._bursts.read()
