"""Cluster subjects into broad peer groups using k-means on their tokens."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.operators.features import with_hashed_features
from peerfence.operators.joins import lookup_join
from peerfence.plans.detection import Evidence
from peerfence.staging import IterationStager, stage, stage_measured

# Feature hashing bounds the size of the initial centroids, which every task holds in memory.
_GUESS_FEATURES = 2**15
_SEED = 7
# Smaller gains in squared distance may be rounding error and could make assignments oscillate.
_MIN_GAIN = 1e-9


def cluster_subjects(evidence: Evidence, max_clusters: int = 20) -> DataFrame:
    """Assign each eligible subject to its nearest centroid and return `(subject, cluster_no)`.

    Fits on distinct profiles weighted by subject count, which is equivalent to clustering the
    subjects. An initial clustering on hashed tokens is refined on the original tokens until
    convergence. Refinement stores centroids in a DataFrame, so vocabulary size is not limited.
    """
    clusters = _initial_clusters(evidence.profiles, max_clusters)
    n_reassigned = True
    stager = IterationStager()
    while n_reassigned:
        reassigned = _reassign_clusters(clusters, max_clusters)
        clusters, n_reassigned = stager.stage_measured(reassigned, "count_if(moved)")
    clustered = lookup_join(evidence.eligible, clusters.drop("tokens"), ["profile_key"])
    return clustered.select("subject", "cluster_no")


def _initial_clusters(profiles: DataFrame, max_clusters: int) -> DataFrame:
    hashed = with_hashed_features(profiles, _GUESS_FEATURES).sortWithinPartitions(
        "profile_key"
    )
    points, n_points = stage_measured(
        hashed.select("profile_key", "tokens", "n_subjects", "features")
    )
    if n_points < 2:
        return points.drop("features").withColumn("cluster_no", F.lit(0))
    # The row solver, unlike the block solver, handles fewer distinct points than clusters.
    k_means = KMeans(
        k=max_clusters,
        weightCol="n_subjects",
        predictionCol="cluster_no",
        seed=_SEED,
        solver="row",
    )
    return stage(k_means.fit(points).transform(points).drop("features"))


def _reassign_clusters(clusters: DataFrame, max_clusters: int) -> DataFrame:
    """Run one iteration of Lloyd's algorithm, flagging reassigned profiles as `moved`."""
    sizes = dict(
        clusters.groupBy("cluster_no").sum("n_subjects").take(max_clusters)
    ) or {0: 1}
    postings = (
        clusters.withColumn("token", F.explode("tokens")).drop("tokens").hint("merge")
    )
    mean_exprs = (
        f"sum(n_subjects * int(cluster_no = {k})) / {sizes[k]} AS mean{k}"
        for k in sizes
    )
    centroids, sq_norms = stage_measured(
        postings.groupBy("token").agg(*map(F.expr, mean_exprs)),
        f"array({', '.join(f'coalesce(sum(mean{k} * mean{k}), 0)' for k in sizes)})",
    )
    # Omit the profile's own squared norm, which is constant across clusters.
    cost_exprs = (
        f"{k}, {sq_norm!r}D - 2 * sum(mean{k})" for k, sq_norm in zip(sizes, sq_norms)
    )
    distances = (
        lookup_join(postings, centroids, ["token"])
        .groupBy("profile_key")
        .agg(F.expr(f"map({', '.join(cost_exprs)}) AS costs"))
    )
    nearest_sql = "array_min(arrays_zip(map_values(costs), map_keys(costs)))"
    return (
        clusters.join(distances, "profile_key")
        .withColumn(
            "best", F.expr(nearest_sql).cast("struct<cost:double,cluster_no:int>")
        )
        .withColumn("moved", F.expr(f"best.cost < costs[cluster_no] - {_MIN_GAIN}"))
        .withColumn("cluster_no", F.expr("IF(moved, best.cluster_no, cluster_no)"))
        .drop("costs", "best")
    )
