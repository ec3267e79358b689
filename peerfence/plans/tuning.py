"""Metrics for tuning the similarity method, threshold and fence settings for a graph."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators.cohorts import profile_cohorts
from peerfence.operators.facts import FACT_KEY
from peerfence.operators.fences import group_fences, filter_outliers, with_fences
from peerfence.operators.joins import lookup_join, union_all
from peerfence.operators.methods import Exact, SimilarityMethod, MinHash
from peerfence.operators.neighbourhoods import Neighbourhoods, find_neighbourhoods
from peerfence.operators.quartiles import compute_group_quartiles
from peerfence.operators.set_joins import DistanceBelow, Sets, find_similar_pairs
from peerfence.operators.similarity import profile_sets
from peerfence.plans.detection import GROUP_KEY, Detection, Evidence
from peerfence.settings import DEFAULT_FENCES, FenceRule
from peerfence.staging import run_concurrently, stage, stage_measured

THRESHOLD_PERCENTS = (50, 60, 70, 80, 90)
_THRESHOLD_PCT_EXPR = "int(round(threshold * 100)) AS threshold_pct"


def _build_parameter_grid(
    spark: SparkSession, **param_values: Sequence[int]
) -> DataFrame:
    """Build one row per parameter combination, so that results cover every combination."""
    rows_sql = ", ".join(
        f"({', '.join(map(str, row))})" for row in product(*param_values.values())
    )
    return spark.sql(f"VALUES {rows_sql}").toDF(*param_values)


def _sum_by_parameters(param_grid: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Sum the metric columns of `metric_dfs` per row of `param_grid`, defaulting to 0."""
    combined = param_grid
    for metric_df in metric_dfs:
        combined = combined.unionByName(metric_df, allowMissingColumns=True)
    metric_columns = combined.drop(*param_grid.columns).columns
    return combined.groupBy(*param_grid.columns).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
    )


def _find_exact_neighbourhoods(
    profiles: DataFrame, percents: Sequence[int]
) -> Neighbourhoods:
    min_threshold, *higher_thresholds = (
        percent / 100 for percent in sorted(set(percents))
    )
    return find_neighbourhoods(profiles, Exact(min_threshold), higher_thresholds)


def run_threshold_sweep(
    evidence: Evidence,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    rule: FenceRule = DEFAULT_FENCES,
) -> DataFrame:
    """Count pairs, cohorts, coverage and outliers per threshold with one exact similarity join."""
    cohorts = profile_cohorts(
        _find_exact_neighbourhoods(evidence.profiles, percents), keep_loners=True
    )
    values = evidence.with_profile_keys(evidence.facts).select(
        "profile_key", "property", "value"
    )
    values, n_facts = stage_measured(values)
    assignments = stage(
        cohorts.selectExpr("profile_key", _THRESHOLD_PCT_EXPR, "cohort_id")
    )
    cohort_facts = lookup_join(values, assignments, ["profile_key"])
    keys = ["threshold_pct", *GROUP_KEY]
    fences = stage(group_fences(cohort_facts, keys, rule, rows_per_group=n_facts))
    return _sum_by_parameters(
        _build_parameter_grid(values.sparkSession, threshold_pct=percents),
        cohorts.selectExpr(
            _THRESHOLD_PCT_EXPR,
            "n_profiles AS n_profile_pairs",
            "int(profile_id = cohort_id) AS n_cohorts",
        ),
        fences.selectExpr("threshold_pct", "1 AS n_groups", "n AS n_tested"),
        filter_outliers(cohort_facts, fences, keys).selectExpr(
            "threshold_pct", "1 AS n_outliers"
        ),
    )


def run_fence_sweep(
    detection: Detection,
    size_limits: Sequence[int] = (5, 10, 30, 100),
    k_tenths: Sequence[int] = (15, 20, 30),
) -> DataFrame:
    """Count tested groups, tested facts and outliers for each size limit and fence multiplier."""
    facts = detection.cohort_facts
    quartiles = compute_group_quartiles(
        facts, GROUP_KEY, min(size_limits), detection.n_facts
    )
    quartiles_by_k = quartiles.withColumn("k_tenths", F.explode(F.lit(list(k_tenths))))
    fences = stage(with_fences(quartiles_by_k, F.expr("k_tenths / 10")))

    def explode_size_limits(df: DataFrame, *count_exprs: str) -> DataFrame:
        exploded = df.withColumn("size_limit", F.explode(F.lit(list(size_limits))))
        return exploded.filter("n > size_limit").selectExpr(
            "size_limit", "k_tenths", *count_exprs
        )

    outliers = filter_outliers(facts, fences, GROUP_KEY)
    return _sum_by_parameters(
        _build_parameter_grid(
            facts.sparkSession, size_limit=size_limits, k_tenths=k_tenths
        ),
        explode_size_limits(fences, "1 AS n_groups", "n AS n_tested"),
        explode_size_limits(
            outliers, "int(side = 'low') AS n_low", "int(side = 'high') AS n_high"
        ),
    )


def estimate_pair_volume(
    profiles: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Estimate the number of ordered subject pairs that the exact method matches per threshold.

    Sums neighbourhood sizes without materialising the pairs. No sampling is used, so the only
    error in `est_pairs` is floating-point rounding.
    """
    profiles, n_subjects = stage_measured(profiles, "coalesce(sum(n_subjects), 0)")
    totals = _find_exact_neighbourhoods(profiles, percents).totals()
    pair_counts = _sum_by_parameters(
        _build_parameter_grid(profiles.sparkSession, threshold_pct=percents),
        totals.selectExpr(
            _THRESHOLD_PCT_EXPR, "double(n_subjects) * n_neighbours AS est_pairs"
        ),
    )
    return pair_counts.selectExpr(
        "threshold_pct", f"{n_subjects}L AS n_subjects", "est_pairs"
    )


def find_close_profile_pairs(
    profiles: DataFrame, max_distance: float = 0.45
) -> DataFrame:
    """Find all unique profile pairs whose token sets have a Jaccard distance below `max_distance`.

    Returns `(id1, id2, shared, either, jaccard)` with `id1 < id2`. Unlike MinHash, this has no
    false negatives.
    """
    return find_similar_pairs(
        profile_sets(profiles), DistanceBelow(max_distance)
    ).selectExpr(
        "least(id1, id2) AS id1",
        "greatest(id1, id2) AS id2",
        "shared",
        "size1 + size2 - shared AS either",
        "jaccard",
    )


def _encode_profiles(profiles: DataFrame, method: MinHash) -> Sets:
    token_sets = profiles.selectExpr("profile_id AS id", "n_subjects", "tokens")
    return Sets.of(
        method.encode(token_sets).select("id", "items", method.marks().alias("marks"))
    )


def _with_neighbour_flag(
    pairs: DataFrame, name: str, method: MinHash, encoded: Sets
) -> DataFrame:
    """Replace the encodings `<name>1` and `<name>2` with a `by_<name>` flag marking neighbours."""
    unpacked = pairs.selectExpr(
        f"* EXCEPT ({name}1, {name}2)",
        *(
            f"{name}{n}.{field}1 AS {field}{n}"
            for n in (1, 2)
            for field in ("items", "marks", "size")
        ),
    )
    is_neighbour = method.shares_mark() & method.accepts(F.col("jaccard"))
    passthrough_columns = pairs.drop(f"{name}1", f"{name}2").columns
    return encoded.with_overlap(unpacked).select(
        *passthrough_columns, is_neighbour.alias(f"by_{name}")
    )


def minhash_recall(profiles: DataFrame, methods: Mapping[str, MinHash]) -> DataFrame:
    """Count the true similar profile pairs, and those each method finds, per 0.1 similarity band.

    All methods must use the same threshold and number of hash tables. Their encodings are carried
    through a single join, so each pair is evaluated and counted in the task that produces it.
    """
    ((max_distance, n_tables),) = {
        (m.threshold, m.num_hash_tables) for m in methods.values()
    }
    sets, *encodings = run_concurrently(
        profiles.sparkSession,
        partial(profile_sets, profiles),
        *(partial(_encode_profiles, profiles, method) for method in methods.values()),
    )
    sets_df = sets.rows
    for name, encoded in zip(methods, encodings):
        packed = encoded.rows.selectExpr(
            "id", f"struct({', '.join(encoded.side(1))}) AS {name}"
        )
        sets_df = sets_df.join(packed, "id")
    pairs = find_similar_pairs(
        replace(sets, rows=stage(sets_df)), DistanceBelow(max_distance)
    ).selectExpr(
        *(f"{name}{side}" for name in ("id", *methods) for side in (1, 2)),
        "int(10 * shared div (size1 + size2 - shared)) AS band",
        f"1 - pow(1 - jaccard, {n_tables}) AS chance",
    )
    for (name, method), encoded in zip(methods.items(), encodings):
        pairs = _with_neighbour_flag(pairs, name, method, encoded)
    return pairs.groupBy("band").agg(
        F.expr("count(*) AS n_true"),
        *(F.expr(f"count_if(by_{name}) AS n_{name}") for name in methods),
        F.expr("avg(chance) AS expected_recall"),
    )


def method_agreement(
    evidence: Evidence,
    methods: Mapping[str, SimilarityMethod],
    rule: FenceRule = DEFAULT_FENCES,
) -> DataFrame:
    """Return the facts flagged by any method, with `n_methods` and a `by_<name>` flag for each."""
    evidence.share()

    def detect_outliers(name: str) -> DataFrame:
        outliers = Detection(evidence, methods[name], rule).outliers
        return outliers.select(*FACT_KEY, F.lit(name).alias("method"))

    flags = union_all(
        run_concurrently(
            evidence.spark, *(partial(detect_outliers, n) for n in methods)
        )
    )
    return flags.groupBy(*FACT_KEY).agg(
        *(F.bool_or(F.col("method") == name).alias(f"by_{name}") for name in methods),
        F.expr("int(count(*)) AS n_methods"),
    )
