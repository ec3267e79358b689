"""Compare two releases of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.facts import FACT_COLUMNS, FACT_KEY
from peerfence.operators.fences import apply_fences, group_fences
from peerfence.operators.joins import lookup_join, with_group_aggregates
from peerfence.plans.baseline import Baseline
from peerfence.plans.detection import GROUP_KEY, Detection, Evidence
from peerfence.staging import run_concurrently, stage, stage_measured


def diff_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the subject and property pairs whose value sets differ, ignoring lexical form."""
    key = ["subject", "property", "value"]
    combined = old_facts.selectExpr(*key, "true AS is_old").union(
        new_facts.selectExpr(*key, "false")
    )
    status = "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END"
    return (
        combined.groupBy(*key)
        .agg(
            F.expr("bool_or(is_old) AS in_old"), F.expr("bool_or(NOT is_old) AS in_new")
        )
        .groupBy("subject", "property")
        .agg(
            F.expr("count_if(in_old) AS n_old"),
            F.expr("count_if(in_new) AS n_new"),
            F.expr("count_if(in_old AND in_new) AS n_common"),
        )
        .filter("n_common < greatest(n_old, n_new)")
        .selectExpr(
            "subject", "property", f"{status} AS status", "n_old", "n_new", "n_common"
        )
    )


def _get_fact_states(detection: Detection) -> DataFrame:
    state = """CASE WHEN side IS NOT NULL THEN 'outlier'
                    WHEN n IS NULL THEN 'untested' ELSE 'inside' END"""
    return detection.checked_facts.selectExpr(*FACT_KEY, f"{state} AS state")


def diff_outliers(old: Detection, new: Detection) -> DataFrame:
    """Return the old and new state of each fact that is an outlier in either release.

    Each state is 'outlier', 'inside', 'untested' or 'absent'.
    """
    before, after = run_concurrently(
        old.evidence.spark, lambda: _get_fact_states(old), lambda: _get_fact_states(new)
    )
    return (
        before.withColumnRenamed("state", "old_state")
        .join(after.withColumnRenamed("state", "new_state"), FACT_KEY, "full")
        .filter("'outlier' IN (old_state, new_state)")
        .fillna("absent", ["old_state", "new_state"])
    )


def count_cohort_transitions(old: Detection, new: Detection) -> DataFrame:
    """Count the subjects shared by each pair of old and new cohorts.

    `successor` flags the new cohort that receives the most subjects from each old cohort.
    """
    before, after = run_concurrently(
        old.evidence.spark, lambda: old.cohorts, lambda: new.cohorts
    )
    transitions = (
        before.selectExpr(
            "subject", "cohort_id AS old_cohort_id", "cohort_size AS old_size"
        )
        .join(
            after.selectExpr(
                "subject", "cohort_id AS new_cohort_id", "cohort_size AS new_size"
            ),
            "subject",
        )
        .groupBy("old_cohort_id", "new_cohort_id", "old_size", "new_size")
        .agg(F.expr("count(*) AS n_subjects"))
    )
    successor_expr = "min(struct(-n_subjects, new_cohort_id)).new_cohort_id AS heir"
    return with_group_aggregates(
        stage(transitions), ["old_cohort_id"], successor_expr
    ).selectExpr(
        "old_cohort_id",
        "new_cohort_id",
        "n_subjects",
        "old_size",
        "new_size",
        "new_cohort_id = heir AS successor",
    )


def compute_fence_drift(old: Detection, new_facts: DataFrame) -> DataFrame:
    """Measure each group's quartile drift in a new release, using the old cohort assignments.

    A systematic error across a group, such as a unit change, causes no outliers in either release.
    `shift` is the larger absolute quartile change divided by the old IQR, and `drifted` is true if
    a new quartile lies outside the old fences.
    """
    cohort_facts, n_facts = stage_measured(
        old.evidence.join_by_subject(new_facts, old.cohorts)
    )
    new_fences = group_fences(
        cohort_facts, GROUP_KEY, old.rule, rows_per_group=n_facts
    ).selectExpr(*GROUP_KEY, "n AS new_n", "q1 AS new_q1", "q3 AS new_q3")
    return old.fences.join(new_fences, GROUP_KEY).selectExpr(
        *GROUP_KEY,
        "n AS old_n",
        "new_n",
        "q1 AS old_q1",
        "q3 AS old_q3",
        "new_q1",
        "new_q3",
        "try_divide(greatest(abs(new_q1 - q1), abs(new_q3 - q3)), iqr) AS shift",
        "new_q1 < lower OR new_q3 > upper AS drifted",
    )


def check_new_facts(
    baseline: Baseline, old_facts: DataFrame, new: Evidence
) -> DataFrame:
    """Check the facts added in a new release against the baseline fences, without refitting.

    A subject with no baseline cohort falls back to the cohort of the baseline profile with
    identical tokens.
    """
    added = new.facts.join(old_facts, FACT_KEY, "left_anti")
    fallback_cohorts = lookup_join(
        new.eligible, baseline.profiles, ["profile_key"]
    ).selectExpr("subject", "cohort_id AS profile_cohort_id")
    cohorts = baseline.cohorts.join(fallback_cohorts, "subject", "full").selectExpr(
        "subject", "coalesce(cohort_id, profile_cohort_id) AS cohort_id"
    )
    with_cohorts = lookup_join(added, cohorts, ["subject"], "left")
    return apply_fences(with_cohorts, baseline.fences, GROUP_KEY).selectExpr(
        *FACT_COLUMNS,
        "cohort_id",
        "coalesce(side, IF(n IS NULL, 'untested', 'inside')) AS verdict",
    )
