"""Coverage metrics for a detection run: which records were checked or skipped, and why."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.numbers import is_number
from peerfence.functions.sets import format_token_set
from peerfence.operators import facts
from peerfence.operators.joins import with_group_aggregates
from peerfence.plans.detection import Detection
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.staging import stage


def filter_funnel(
    triples: DataFrame, detection: Detection, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return `(stage_no, stage, n_left, n_dropped)` for each stage from `triples` to outliers."""
    row_filters = {
        "input": F.lit(True),
        "kind": facts.has_literal_object(),
        "datatype": facts.has_numeric_datatype(terms),
        "predicate": facts.has_measurement_predicate(terms),
        "number": is_number(F.col("object")),
    }
    fact_count_cols = {
        "distinct": "*",
        "profiled": "cohort_id",
        "tested": "n",
        "outlier": "side",
    }
    cumulative_filters = zip(row_filters, accumulate(row_filters.values(), and_))
    row_counts = triples.agg(
        *(F.count_if(condition).alias(name) for name, condition in cumulative_filters)
    )
    fact_counts = detection.checked_facts.agg(
        *(F.count(column).alias(name) for name, column in fact_count_cols.items())
    )

    stage_names = [*row_filters, *fact_count_cols]
    stage_structs = (
        f"struct({stage_no} AS stage_no, '{name}' AS stage, `{name}` AS n_left,"
        f" `{previous}` - `{name}` AS n_dropped)"
        for stage_no, (previous, name) in enumerate(
            zip([stage_names[0], *stage_names], stage_names), start=1
        )
    )
    return (
        row_counts.unionByName(fact_counts, allowMissingColumns=True)
        .agg(*(F.max(name).alias(name) for name in stage_names))
        .selectExpr(f"inline(array({', '.join(stage_structs)}))")
    )


def compute_property_quality(detection: Detection) -> DataFrame:
    """Count tested facts, skipped facts by reason, and outliers for each property.

    Under the MinHash methods, `n_no_profile` also covers subjects that have no neighbour.
    """
    return detection.checked_facts.groupBy("property").agg(
        F.expr("count(*) AS n_facts"),
        F.expr("count_if(cohort_id IS NULL) AS n_no_profile"),
        F.expr("count(cohort_id) - count(n) AS n_small_group"),
        F.expr("count(n) AS n_tested"),
        F.expr("count_if(side = 'low') AS n_low"),
        F.expr("count_if(side = 'high') AS n_high"),
        F.expr("try_divide(count(side), count(n)) AS outlier_rate"),
    )


def cohort_summary(detection: Detection) -> DataFrame:
    """Return each cohort's size, tokens common to all members, properties and detection counts."""
    profiles = detection.evidence.profiles.select("profile_key", "tokens").join(
        detection.profile_cohorts.select("profile_key", "cohort_id", "cohort_size"),
        "profile_key",
    )
    core_token = F.when(F.expr("count = n_profiles"), F.col("token"))
    member_stats = (
        with_group_aggregates(stage(profiles), ["cohort_id"], "count(*) AS n_profiles")
        .selectExpr("*", "cohort_size AS n_subjects", "explode(tokens) AS token")
        .groupBy("cohort_id", "n_subjects", "n_profiles", "token")
        .count()
        .groupBy("cohort_id", "n_subjects", "n_profiles")
        .agg(format_token_set(F.collect_list(core_token)).alias("core_tokens"))
    )
    fact_stats = (
        detection.checked_facts.filter("cohort_id IS NOT NULL")
        .groupBy("cohort_id")
        .agg(
            format_token_set(F.collect_set("property")).alias("properties"),
            F.expr("count(*) AS n_facts"),
            F.expr("count(n) AS n_tested"),
            F.expr("count(side) AS n_outliers"),
        )
    )
    return member_stats.join(fact_stats, "cohort_id")
