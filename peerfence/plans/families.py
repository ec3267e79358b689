"""Profile clustering at a coarser level than cohorts, and similarity scores for subject pairs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerfence.functions.names import term_name
from peerfence.functions.sets import hypernym_key
from peerfence.operators.graphs import connected_components
from peerfence.operators.joins import lookup_join, with_group_aggregates
from peerfence.operators.methods import Exact
from peerfence.operators.neighbourhoods import (
    ProfileBundles,
    Neighbourhoods,
    find_neighbourhoods,
)
from peerfence.operators.set_joins import Sets
from peerfence.plans.detection import Detection
from peerfence.plans.variants import find_cohort_outliers
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.staging import IterationStager, run_concurrently, stage


def score_pairs(
    pairs: DataFrame, profiles: DataFrame, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Return `(pair_id, jaccard, similarity, contained)` for each subject pair `(iri1, iri2)`.

    `similarity` is 1 if both subjects have the same non-empty hypernyms, and `jaccard` otherwise.
    `contained` is true if either token set is a subset of the other. All three scores are null if
    either subject is missing from `profiles`.
    """
    features = profiles.select("subject", "tokens", hypernym_key("tokens"))
    sets = Sets.of(features.toDF("id", "items", "hypernyms"))
    matched = pairs.select(
        "pair_id", term_name("iri1", terms), term_name("iri2", terms)
    )
    matched = matched.toDF("pair_id", "id1", "id2")
    for side in (1, 2):
        matched = lookup_join(
            matched, sets.rows.selectExpr(*sets.side(side)), [f"id{side}"]
        )
    scores = sets.with_overlap(matched).selectExpr(
        "pair_id",
        "jaccard",
        "IF(hypernyms1 = hypernyms2, 1, jaccard) AS similarity",
        "shared = least(size1, size2) AS contained",
    )
    return pairs.select("pair_id").join(scores, "pair_id", "left")


def find_similarity_components(
    detection: Detection, min_similarity: float = 0.6
) -> DataFrame:
    """Return each profile's connected component by Jaccard similarity, with its cohort count."""
    profiles = detection.evidence.profiles
    jaccard = Exact(min_similarity, hypernym_shortcut=False)
    components, cohorts = run_concurrently(
        profiles.sparkSession,
        lambda: connected_components(
            find_neighbourhoods(profiles, jaccard).spanning_links()
        ),
        lambda: detection.profile_cohorts.select("profile_key", "cohort_id"),
    )
    members = profiles.join(components.toDF("profile_key", "component"), "profile_key")
    members = members.join(cohorts, "profile_key", "left")
    return with_group_aggregates(
        stage(
            members.selectExpr(
                "component", "profile_id", "n_subjects AS n_own", "cohort_id"
            )
        ),
        ["component"],
        "min(profile_id) AS component_id",
        "count(*) AS n_profiles",
        "sum(n_own) AS n_subjects",
        "count(DISTINCT cohort_id) AS n_cohorts",
    ).select("profile_id", "component_id", "n_profiles", "n_subjects", "n_cohorts")


def detect_profile_communities(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Detect communities in the similarity graph by label propagation (Raghavan et al., 2007).

    Each profile starts with the label of its neighbour with the most subjects, then repeatedly
    adopts the most frequent label in its closed neighbourhood. This tolerates a single missing or
    spurious edge, which would split a cohort. A profile keeps its current label on a tie, so labels
    do not spread along sparse chains; other ties go to the label of the profile with more subjects.
    Iteration stops when no label can change.

    Returns `(profile_key, profile_id, community_id, n_profiles, n_subjects)`, where `community_id`
    is the community's minimum subject and the counts are per community.
    """
    bundles = neighbourhoods.as_bundles()
    bundles = ProfileBundles(stage(bundles.members), stage(bundles.summands))
    profiles = neighbourhoods.profiles.withColumnRenamed("n_subjects", "n_own")
    seeds = profiles.selectExpr("profile_key", "struct(n_own, profile_id) AS label")
    max_label = F.expr("max(label) AS label")
    bundle_labels = (
        lookup_join(bundles.members, seeds, ["profile_key"])
        .groupBy("bundle")
        .agg(max_label)
    )
    labels = bundles.summands_with(bundle_labels).groupBy("profile_key").agg(max_label)
    labels = labels.join(profiles.drop("n_own"), "profile_key")

    members = profiles.join(_propagate_labels(bundles, labels), "profile_key")
    return with_group_aggregates(
        members,
        ["label"],
        "min(profile_id) AS community_id",
        "count(*) AS n_profiles",
        "sum(n_own) AS n_subjects",
    ).drop("label", "n_own")


def find_community_outliers(detection: Detection) -> DataFrame:
    """Find outliers using communities instead of cohorts, leaving fewer facts untested."""
    communities = detect_profile_communities(detection.neighbourhoods)
    members = lookup_join(detection.evidence.eligible, communities, ["profile_key"])
    cohorts = members.selectExpr("subject", "community_id AS cohort_id")
    return find_cohort_outliers(detection.evidence, cohorts, detection.rule)


def _propagate_labels(bundles: ProfileBundles, labels: DataFrame) -> DataFrame:
    """Assign each profile the most frequent label in its neighbourhood until convergence.

    A single update always increases agreement between neighbours, but synchronous updates can
    oscillate. If an iteration does not improve on the best agreement so far, only about half of
    the profiles, selected by hash, may update.
    """
    labels = stage(labels)
    max_agreement = 0
    stager = IterationStager()
    for iteration in count():
        vote_counts, (n_unstable, agreement) = stager.stage_measured(
            _count_label_votes(bundles, labels),
            "struct(count_if(best.votes > own_votes), sum(own_votes))",
        )
        if not n_unstable:
            return vote_counts.select("profile_key", "label")
        update_condition = "best.votes > own_votes"
        if agreement <= max_agreement:
            update_condition += f" AND md5(concat('{iteration} ', profile_id)) < '8'"
        max_agreement = max(max_agreement, agreement)
        labels = vote_counts.selectExpr(
            "profile_key",
            "profile_id",
            f"IF({update_condition}, best.label, label) AS label",
        )


def _count_label_votes(bundles: ProfileBundles, labels: DataFrame) -> DataFrame:
    """Add `own_votes` (votes for the current label) and `best` (the top label and its votes)."""
    label_counts = (
        lookup_join(bundles.members, labels, ["profile_key"])
        .groupBy("bundle", "label")
        .count()
    )
    votes = bundles.summands_with(label_counts).selectExpr(
        "profile_key", "label", "weight * count AS n"
    )
    current_label_filter = "FILTER (WHERE profile_id IS NOT NULL)"
    return (
        votes.unionByName(labels, allowMissingColumns=True)
        .groupBy("profile_key", "label")
        .agg(F.expr("sum(n) AS votes"), F.expr("max(profile_id) AS profile_id"))
        .groupBy("profile_key")
        .agg(
            F.expr("max(struct(votes, label)) AS best"),
            F.expr(f"max(votes) {current_label_filter} AS own_votes"),
            F.expr(f"max(label) {current_label_filter} AS label"),
            F.expr("max(profile_id) AS profile_id"),
        )
    )
