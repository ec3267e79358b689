"""Build a patch that reverts the outlier edits still present in the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.changes import is_valid_change, last_changes, with_triple
from peerfence.operators.facts import extract_fact_keys, is_numeric_fact, with_value
from peerfence.operators.joins import lookup_join
from peerfence.plans.baseline import Baseline
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.staging import stage


def build_rollback_patch(
    changes: DataFrame, baseline: Baseline, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return the deletes and adds that revert active alerts, as `(op, *triple, alert_id)`.

    An alert is active if it is the latest change to its triple, and the patch deletes that triple.
    Values deleted in the same edit (same editor, timestamp, subject and property) are restored if
    they are not outside the fences and are still deleted. `alert_id` is the minimum ID of the
    alerts that triggered the row.
    """
    numeric_changes = changes.filter(is_valid_change() & is_numeric_fact(terms))
    latest = stage(
        with_triple(last_changes(numeric_changes)).select("triple", "op", "change_id")
    )
    columns = ["op", "triple", "change_id", "changed_at", "editor_id"]
    edits = stage(
        with_value(
            extract_fact_keys(with_triple(numeric_changes), terms, columns).distinct()
        )
    )
    edits = baseline.check(edits).withColumn(
        "edit", F.struct("changed_at", "editor_id", "subject", "property")
    )
    alerts = edits.filter("op = 'add' AND side IS NOT NULL")
    active_alerts = stage(
        alerts.join(latest, ["op", "triple", "change_id"], "left_semi")
    )
    alert_ids = active_alerts.groupBy("edit").agg(F.min("change_id").alias("alert_id"))
    replaced = lookup_join(
        edits.filter("op = 'delete' AND side IS NULL"), alert_ids, ["edit"]
    )
    restored = (
        replaced.groupBy("triple")
        .agg(F.min("alert_id").alias("alert_id"))
        .join(latest.filter("op = 'delete'"), "triple", "left_semi")
    )
    deleted = active_alerts.selectExpr(
        "'delete' AS op", "triple.*", "change_id AS alert_id"
    )
    return deleted.union(restored.selectExpr("'add' AS op", "triple.*", "alert_id"))
