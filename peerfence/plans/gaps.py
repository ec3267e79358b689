"""Detect numeric properties that are missing for a subject but present for most of its cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.facts import fact_key_columns, has_literal_object
from peerfence.operators.joins import lookup_join
from peerfence.operators.quartiles import compute_group_medians
from peerfence.plans.detection import GROUP_KEY, Detection
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.staging import stage

_SERIES_KEY = ["subject", "property"]


def missing_values(
    detection: Detection,
    triples: DataFrame,
    min_percent: int = 75,
    terms: GraphTerms = EXAMPLE_TERMS,
) -> DataFrame:
    """Find the expected properties that each subject has no numeric value for.

    A property is expected in a cohort if its group is tested and at least `min_percent` of the
    cohort's subjects have it. The rows processed therefore scale with the number of facts, not
    with subjects times properties.

    Returns `(subject, property, cohort_id, cohort_size, n_stating, reason, estimate)`. `reason` is
    'unusable' if `triples` has any literal for that subject and property, and 'absent' otherwise.
    `estimate` is the group median.
    """
    facts = detection.cohort_facts
    fact_counts = stage(facts.groupBy("cohort_id", *_SERIES_KEY).count())
    group_counts = fact_counts.groupBy(*GROUP_KEY).agg(
        F.expr("sum(count) AS n"), F.expr("count(*) AS n_stating")
    )
    cohort_sizes = detection.profile_cohorts.select(
        "cohort_id", "cohort_size"
    ).distinct()
    expected = stage(
        lookup_join(group_counts, cohort_sizes, ["cohort_id"]).filter(
            f"n > {detection.rule.size_limit} AND n_stating < cohort_size"
            f" AND 100 * n_stating >= {min_percent} * cohort_size"
        )
    )
    medians = compute_group_medians(
        lookup_join(facts, expected, GROUP_KEY, "left_semi"), GROUP_KEY
    )
    expected = stage(expected.join(medians, GROUP_KEY))
    candidates = lookup_join(
        detection.cohorts.select("subject", "cohort_id"), expected, ["cohort_id"]
    )
    literals = triples.filter(has_literal_object()).withColumns(fact_key_columns(terms))
    literal_keys = literals.selectExpr(*_SERIES_KEY, "'unusable' AS reason").distinct()
    return (
        candidates.join(fact_counts, _SERIES_KEY, "left_anti")
        .join(literal_keys, _SERIES_KEY, "left")
        .selectExpr(
            *_SERIES_KEY,
            "cohort_id",
            "cohort_size",
            "n_stating",
            "coalesce(reason, 'absent') AS reason",
            "median AS estimate",
        )
    )
