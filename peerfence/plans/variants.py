"""Alternative peer groupings for facts that the default cohorts cover poorly or not at all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators import profiles
from peerfence.operators.facts import FACT_COLUMNS, base_unit_facts, numeric_facts
from peerfence.operators.fences import (
    apply_fences,
    violated_fences,
    group_fences,
    filter_outliers,
    is_range_within_fences,
    with_fences,
)
from peerfence.operators.joins import lookup_join
from peerfence.operators.quartiles import (
    estimate_group_quartiles,
    compute_group_quartiles,
    compute_pooled_quartiles,
)
from peerfence.plans.detection import GROUP_KEY, Detection, Evidence
from peerfence.settings import (
    DEFAULT_FENCES,
    EXAMPLE_TERMS,
    SUPERTYPES,
    FenceRule,
    GraphTerms,
)
from peerfence.staging import stage, stage_measured

# Maximum average fan-out when joining facts to their types. Above it, pooled quartiles are used.
_MAX_COPIES_PER_FACT = 12


def build_pruned_evidence(
    triples: DataFrame,
    supertypes: Sequence[str] = SUPERTYPES,
    terms: GraphTerms = EXAMPLE_TERMS,
) -> Evidence:
    """Build evidence without generic supertypes, which make unrelated subjects appear similar."""
    pruned = profiles.prune_supertypes(
        profiles.eligible_profiles(triples, terms), supertypes
    )
    return Evidence(numeric_facts(triples, terms), pruned)


def build_base_unit_evidence(
    triples: DataFrame, units: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> Evidence:
    """Build evidence from facts of every convertible datatype, with values in base units."""
    facts = stage(base_unit_facts(triples, units, terms))
    subject_profiles = profiles.build_subject_profiles(triples, terms)
    return Evidence(facts, profiles.filter_profiles_with_facts(subject_profiles, facts))


def estimate_fences(detection: Detection) -> DataFrame:
    """Estimate each tested group's fences with a quantile sketch, in one pass over the facts."""
    quartiles = estimate_group_quartiles(
        detection.cohort_facts, GROUP_KEY, detection.rule.size_limit
    )
    return with_fences(quartiles, detection.rule.k)


def estimate_outliers(detection: Detection) -> DataFrame:
    """Return the facts outside the approximate fences from `estimate_fences`.

    Results can differ from exact detection only for values near a fence.
    """
    return filter_outliers(
        detection.cohort_facts, stage(estimate_fences(detection)), GROUP_KEY
    )


def find_cohort_outliers(
    evidence: Evidence, cohorts: DataFrame, rule: FenceRule = DEFAULT_FENCES
) -> DataFrame:
    """Find outliers using custom cohorts, given as one `(subject, cohort_id)` row per subject."""
    cohort_facts, n_facts = stage_measured(
        evidence.join_by_subject(evidence.facts, cohorts)
    )
    fences = group_fences(cohort_facts, GROUP_KEY, rule, rows_per_group=n_facts)
    return filter_outliers(cohort_facts, stage(fences), GROUP_KEY)


def find_small_group_outliers(detection: Detection) -> DataFrame:
    """Find outliers in groups too small to test, using each subject's whole neighbourhood."""
    facts = detection.cohort_facts
    size_limit = detection.rule.size_limit
    bundles = detection.neighbourhoods.as_bundles()

    agg_exprs = ("count(*) AS count", "min(value) AS least", "max(value) AS greatest")
    group_stats = facts.groupBy(*GROUP_KEY).agg(*map(F.expr, agg_exprs))
    small_groups = stage(group_stats.filter(f"count <= {size_limit}").drop("count"))

    def prune_pools(pools: DataFrame) -> DataFrame:
        """Drop pools whose group's value range is known to be within the fences."""
        with_ranges = lookup_join(
            pools,
            small_groups.withColumnRenamed("cohort_id", "pool"),
            ["pool", "property"],
        )
        return with_ranges.filter(
            ~is_range_within_fences("least", "greatest", detection.rule.k)
        )

    # A cohort's profiles share one neighbourhood, so use the profile whose ID is the cohort ID.
    representatives = detection.neighbourhoods.profiles.withColumnRenamed(
        "profile_id", "cohort_id"
    )
    pool_weights = lookup_join(
        bundles.summands,
        lookup_join(small_groups, representatives, ["cohort_id"]),
        ["profile_key"],
    )
    pool_weights = stage(
        pool_weights.selectExpr("cohort_id AS pool", "property", "bundle", "weight")
    )

    members = lookup_join(
        bundles.members,
        pool_weights.select("bundle").distinct(),
        ["bundle"],
        "left_semi",
    )
    keyed_facts = detection.evidence.with_profile_keys(facts)
    value_counts = keyed_facts.groupBy("profile_key", "property", "value").count()
    bundle_values = lookup_join(value_counts, stage(members), ["profile_key"])
    quartiles = compute_pooled_quartiles(
        bundle_values, pool_weights, size_limit, prune_pools
    )
    fences = with_fences(
        quartiles.withColumnRenamed("pool", "cohort_id"), detection.rule.k
    )
    return filter_outliers(facts, fences, GROUP_KEY)


def find_outliers_by_type(
    evidence: Evidence, rule: FenceRule = DEFAULT_FENCES
) -> DataFrame:
    """Find facts that are outliers within at least one of their subject's types.

    `n_tested` counts the subject's types with fences for the property, `n_flagging` those that flag
    the fact, and `narrowest_type` is the flagging type with the fewest facts.
    """
    facts, n_facts = stage_measured(evidence.with_profile_keys(evidence.facts))
    types = stage(
        profiles.explode_type_tokens(evidence.profiles.select("profile_key", "tokens"))
    )
    groups, n_copies = stage_measured(
        lookup_join(
            facts.groupBy("profile_key", "property").count(), types, ["profile_key"]
        ),
        "coalesce(sum(count), 0)",
    )
    if n_copies <= _MAX_COPIES_PER_FACT * n_facts:
        facts_by_type = lookup_join(facts, types, ["profile_key"])
        quartiles = compute_group_quartiles(
            facts_by_type, ["token", "property"], rule.size_limit, n_facts
        )
    else:
        quartiles = compute_pooled_quartiles(
            facts.groupBy(F.expr("profile_key AS bundle"), "property", "value").count(),
            groups.selectExpr(
                "token AS pool", "property", "profile_key AS bundle", "1 AS weight"
            ),
            rule.size_limit,
        ).withColumnRenamed("pool", "token")

    # Collect the fences of all a profile's types into one row per property to avoid join fan-out.
    # Most facts fall within the tightest bounds and are filtered out before the per-type check.
    profile_fences = (
        lookup_join(groups, with_fences(quartiles, rule.k), ["token", "property"])
        .groupBy("profile_key", "property")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n, token, lower, upper))) AS fences"
            ),
            F.expr("max(lower) AS tightest_lower"),
            F.expr("min(upper) AS tightest_upper"),
        )
    )
    return (
        lookup_join(facts, stage(profile_fences), ["profile_key", "property"])
        .filter("value < tightest_lower OR value > tightest_upper")
        .withColumn("flagging", violated_fences("fences"))
        .filter("size(flagging) > 0")
        .selectExpr(
            *FACT_COLUMNS,
            "bigint(size(fences)) AS n_tested",
            "bigint(size(flagging)) AS n_flagging",
            "flagging[0].token AS narrowest_type",
        )
    )


def cohort_versus_global(detection: Detection) -> DataFrame:
    """Return the facts that are outliers in their cohort, globally for their property, or both."""
    global_fences = group_fences(
        detection.placed_facts, ["property"], detection.rule, detection.n_facts
    )
    cohort_results = detection.checked_facts.selectExpr(
        *FACT_COLUMNS, "n IS NOT NULL AS tested", "side IS NOT NULL AS flagged"
    )
    finding_expr = """CASE WHEN flagged AND side IS NOT NULL THEN 'both' WHEN flagged THEN 'cohort_only'
                      WHEN tested THEN 'cleared_by_cohort' ELSE 'global_untested' END AS finding"""
    return (
        apply_fences(cohort_results, stage(global_fences), ["property"])
        .filter("flagged OR side IS NOT NULL")
        .selectExpr(
            *FACT_COLUMNS,
            finding_expr,
            "lower AS global_lower",
            "upper AS global_upper",
        )
    )
