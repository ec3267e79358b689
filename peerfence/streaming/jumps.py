"""Detect large jumps between a subject's consecutive values, without needing a cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators.changes import numeric_inserts
from peerfence.operators.joins import lookup_join
from peerfence.operators.ordering import with_preceding_aggregate
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources.batched import BatchedTable, KeyedTable, partition_by_hash
from peerfence.staging import stage
from peerfence.streaming.runner import StreamingJob, append_unseen_changes

_SERIES_KEY = ["subject", "property"]
_EDIT_STRUCT_EXPR = "struct(changed_at, change_id, value)"


class ValueJumps(StreamingJob):
    """Detects inserts that flip a value's sign or change its magnitude by more than `factor` times.

    Inserts are ordered by event time, so a late arrival can create or retract a jump for the next
    insert. Each batch therefore recomputes every affected series from its earliest new insert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factor: float = 5,
        terms: GraphTerms = EXAMPLE_TERMS,
    ):
        super().__init__(spark, folder)
        self._factor, self._terms = factor, terms
        base_ddl = (
            "change_id long, changed_at timestamp, subject string, property string"
        )
        initial_ddl = "subject string, property string, value double"
        by_series = partition_by_hash(*_SERIES_KEY)
        insert_ddl = f"{base_ddl}, value double"
        jump_ddl = f"{base_ddl}, previous_value double, value double"
        self._starts = BatchedTable(
            spark, f"{folder}/starts", initial_ddl, partitioning=by_series
        )
        self._adds = BatchedTable(
            spark, f"{folder}/adds", insert_ddl, partitioning=by_series
        )
        self._jumps = KeyedTable(
            spark, f"{folder}/jumps", jump_ddl, ["change_id", *_SERIES_KEY], _SERIES_KEY
        )

    def initialise(self, facts_df: DataFrame) -> None:
        """Store the initial value of each subject and property with exactly one distinct value."""
        ranges_df = facts_df.groupBy(*_SERIES_KEY).agg(
            F.expr("min(value) AS value"), F.expr("max(value) AS top")
        )
        self._starts.add(0, ranges_df.filter("value = top").drop("top"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_inserts_df = append_unseen_changes(
            self._adds, batch_id, stage(numeric_inserts(batch_df, self._terms))
        )
        affected_df = new_inserts_df.groupBy(*_SERIES_KEY).agg(
            F.expr("min(changed_at) AS since")
        )
        existing_df = lookup_join(
            self._jumps.read(batch_id, affected_df), affected_df, _SERIES_KEY
        )
        self._jumps.replace(
            batch_id, existing_df.filter("changed_at >= since"), self._find(affected_df)
        )

    def _find(self, affected_df: DataFrame) -> DataFrame:
        """Return the jumps in each affected series at or after its `since` timestamp."""
        # Initial values have a null timestamp, so they sort before every change. Rows before
        # `since` share a null `open_id`, so the aggregation keeps only the latest of them.
        inserts_df = self._adds.read(near=affected_df)
        initial_df = self._starts.read(near=affected_df)
        history_df = inserts_df.unionByName(initial_df, allowMissingColumns=True)
        open_id = F.expr("IF(changed_at >= since, change_id, NULL) AS open_id")
        recent_df = (
            lookup_join(history_df, affected_df, _SERIES_KEY)
            .groupBy(*_SERIES_KEY, open_id)
            .agg(F.expr(f"max({_EDIT_STRUCT_EXPR}) AS edit"))
            .select(*_SERIES_KEY, "open_id", "edit.*")
        )
        order_cols = ["changed_at", "change_id"]
        lagged_df = with_preceding_aggregate(
            recent_df, "previous", "max", _EDIT_STRUCT_EXPR, _SERIES_KEY, order_cols
        )
        magnitudes = "abs(value), abs(previous_value)"
        return (
            lagged_df.filter("open_id IS NOT NULL AND previous IS NOT NULL")
            .selectExpr(
                *order_cols, *_SERIES_KEY, "previous.value AS previous_value", "value"
            )
            .filter(
                f"greatest({magnitudes}) > {self._factor}D * least({magnitudes})"
                " OR signum(value) * signum(previous_value) < 0"
            )
        )

    def result(self) -> DataFrame:
        """Return `(change_id, changed_at, subject, property, previous_value, value)`."""
        return self._jumps.read()
