"""Prioritize outliers for manual review and suggest repairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.sets import format_token_set
from peerfence.operators.facts import FACT_COLUMNS, FACT_KEY, extract_fact_keys
from peerfence.operators.joins import lookup_join
from peerfence.operators.ordering import get_top_n_per_group
from peerfence.plans.detection import Detection
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources.reports import report_line

# Corrections for common sign and scale errors, in order of preference.
REPAIRS = {
    "negate": "-value",
    "div_10": "value / 10",
    "mul_10": "value * 10",
    "div_100": "value / 100",
    "mul_100": "value * 100",
    "div_1000": "value / 1000",
    "mul_1000": "value * 1000",
    "div_1000000": "value / 1000000",
    "mul_1000000": "value * 1000000",
}


def top_outliers(outliers: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each property's top outliers by `severity`, the distance beyond the fence in IQRs.

    Groups with a zero interquartile range are excluded because their severity is undefined.
    """
    severity = F.expr("IF(side = 'low', lower - value, value - upper) / iqr")
    scored = outliers.filter("iqr > 0").withColumn("severity", severity)
    return get_top_n_per_group(
        scored, ["property"], [F.desc("severity"), "subject", "lexical"], top_n
    ).select("property", "rank_no", "subject", "lexical", "cohort_id", "severity")


def suspect_subjects(detection: Detection) -> DataFrame:
    """Find subjects with outliers in at least two properties and at least half of those tested.

    This many outliers suggest an incorrect type or merged entities rather than incorrect values.
    """
    flagged_property = F.when(F.col("flagged"), F.col("property"))
    return (
        detection.checked_facts.filter("n IS NOT NULL")
        .groupBy("subject", "cohort_id", "property")
        .agg(F.expr("count(side) > 0 AS flagged"))
        .groupBy("subject", "cohort_id")
        .agg(
            F.expr("count(*) AS n_tested"),
            F.expr("count_if(flagged) AS n_flagged"),
            format_token_set(F.collect_list(flagged_property)).alias("properties"),
        )
        .filter("n_flagged >= 2 AND 2 * n_flagged >= n_tested")
    )


def conflicting_values(detection: Detection) -> DataFrame:
    """Find subjects with multiple distinct values for a property.

    `settled_value` is the value within the fences if there is exactly one, and null otherwise.
    """
    values = detection.checked_facts.selectExpr(
        "subject", "property", "value", "IF(n IS NULL, NULL, side IS NULL) AS inside"
    )
    return (
        values.distinct()
        .groupBy("subject", "property")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(int(inside)) AS n_inside"),
            F.expr(
                "IF(count_if(inside) = 1, max(IF(inside, value, NULL)), NULL) AS settled_value"
            ),
        )
        .filter("n_values > 1")
    )


def suggest_repairs(outliers: DataFrame) -> DataFrame:
    """For each outlier, suggest the repair within the fences closest to their midpoint, if any."""
    candidate_structs = ", ".join(
        f"struct(abs({repair_expr} - (q1 + q3) / 2) AS miss, {preference} AS preference,"
        f" '{name}' AS repair, {repair_expr} AS repaired_value)"
        for preference, (name, repair_expr) in enumerate(REPAIRS.items())
    )
    valid_repairs_expr = f"filter(array({candidate_structs}), option -> option.repaired_value BETWEEN lower AND upper)"
    return outliers.selectExpr(
        *FACT_COLUMNS, f"array_min({valid_repairs_expr}) AS best"
    ).select(*FACT_COLUMNS, "best.repair", "best.repaired_value")


def review_sample(outliers: DataFrame, per_stratum: int = 10) -> DataFrame:
    """Draw a deterministic sample stratified by property and side.

    Each sampled row represents `weight` outliers.
    """
    stratum_cols = ["property", "side"]
    hash_order = [F.sha2(report_line(), 256), "subject", "lexical"]
    sample = get_top_n_per_group(outliers, stratum_cols, hash_order, per_stratum)
    stratum_sizes = outliers.groupBy(*stratum_cols).agg(F.expr("count(*) AS n_stratum"))
    return sample.join(stratum_sizes, stratum_cols).selectExpr(
        *FACT_KEY,
        "side",
        "n_stratum",
        f"n_stratum / least(n_stratum, {per_stratum}) AS weight",
    )


def find_source_lines(
    parsed: DataFrame, outliers: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return the parsed source lines that match `outliers`, with `line_id` and `file_name`."""
    location_cols = ["line_id", "file_name"]
    raw_term_cols = ["subject_term", "predicate", "datatype"]
    lines = parsed.withColumn("subject_term", F.col("subject"))
    source_facts = extract_fact_keys(lines, terms, keep=location_cols + raw_term_cols)
    return lookup_join(source_facts, outliers, FACT_KEY, "left_semi").select(
        *location_cols, *FACT_KEY, *raw_term_cols
    )
