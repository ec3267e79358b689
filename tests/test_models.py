"""Compare queries with no SQL definition to in-memory implementations on edge-case data."""

import math
from collections import Counter, defaultdict
from hashlib import md5
from itertools import combinations, count

import numpy as np
import pytest

from peerfence.learning import clusters
from peerfence.learning.density import density_outliers
from peerfence.plans.detection import Evidence
from peerfence.queries import learning, outliers, similarity, sql
from peerfence.queries.inputs import build_graph_detection
from tests.helpers import (
    arrow_to_rows,
    assert_same_rows,
    rows,
    run_sql,
    make_subject_df,
)


@pytest.fixture(scope="module")
def defined(awkward_folder):
    """Return a function that runs the named query's reference SQL and returns its rows."""
    return lambda name: arrow_to_rows(run_sql(awkward_folder, sql.load_query_sql(name)))


@pytest.fixture(scope="module")
def communities(defined):
    """Map eligible subjects to (profile, community) using label propagation on an edge list."""
    profiles = {
        tokens: (size, name) for name, tokens, size, _ in defined("distinct_profiles")
    }
    weights = {name: (size, name) for size, name in profiles.values()}
    neighbours = defaultdict(list)
    for src, dst, *_ in defined("similar_profiles_exact"):
        neighbours[src].append(dst)

    best_agreement = 0
    labels = {
        name: max(weights[other] for other in others)
        for name, others in neighbours.items()
    }
    for iteration in count():
        votes = {
            name: Counter(map(labels.get, others))
            for name, others in neighbours.items()
        }
        unstable = [
            name
            for name, counts in votes.items()
            if max(counts.values()) > counts[labels[name]]
        ]
        if not unstable:
            break
        agreement = sum(votes[name][labels[name]] for name in labels)
        for name in unstable:
            if (
                agreement > best_agreement
                or md5(f"{iteration} {name}".encode()).hexdigest() < "8"
            ):
                labels[name] = max(zip(votes[name].values(), votes[name]))[1]
        best_agreement = max(best_agreement, agreement)

    community_ids = {
        name: min(n for n in labels if labels[n] == labels[name]) for name in labels
    }
    profile_ids = {
        subject: profiles[tokens][1] for subject, tokens in defined("eligible_profiles")
    }
    return {
        subject: (name, community_ids[name]) for subject, name in profile_ids.items()
    }


@pytest.fixture(scope="module")
def positions(defined):
    """Map each tested group to its facts and their arcsinh-transformed, IQR-scaled values."""
    quartiles = {
        (cohort, prop): stats[1:3] for cohort, prop, *stats in defined("group_fences")
    }
    groups = defaultdict(dict)
    for *fact, cohort, _, is_tested in defined("comparison_groups"):
        if is_tested:
            q1, q3 = quartiles[cohort, fact[1]]
            scale = max(
                min(abs(q1), abs(q3)) / 10 if q1 * q3 > 0 else max(-q1, q3), 1e-9
            )
            ratios = np.clip([q1 / scale, q3 / scale, fact[3] / scale], -1e100, 1e100)
            low, high, value = np.arcsinh(ratios).tolist()
            groups[cohort, fact[1]][tuple(fact)] = (value - (low + high) / 2) / max(
                high - low, 0.02
            )
    return groups


def find_iqr_outliers(facts, group_by_subject):
    groups = defaultdict(list)
    for fact in facts:
        if fact[0] in group_by_subject:
            groups[group_by_subject[fact[0]], fact[1]].append(fact)
    for (group_id, _), members in groups.items():
        q1, q3 = np.percentile(
            [fact[3] for fact in members], [25, 75], method="weibull"
        ).tolist()
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        for fact in members:
            if len(members) > 10 and not lower <= fact[3] <= upper:
                yield *fact, group_id, len(members), lower, upper


def test_profile_communities(either_spark, awkward_folder, communities):
    n_subjects = Counter(community for _, community in communities.values())
    n_profiles = Counter(community for _, community in set(communities.values()))
    expected = [
        (s, p, c, n_profiles[c], n_subjects[c]) for s, (p, c) in communities.items()
    ]
    assert_same_rows(
        rows(similarity.profile_communities(either_spark, awkward_folder)), expected
    )


def test_outliers_within_communities(spark, awkward_folder, defined, communities):
    community_by_subject = {
        subject: community for subject, (_, community) in communities.items()
    }
    expected = list(find_iqr_outliers(defined("numeric_facts"), community_by_subject))
    assert expected
    assert_same_rows(
        rows(outliers.outliers_communities(spark, awkward_folder)), expected
    )


def test_outliers_within_predicted_types(spark, awkward_folder, defined):
    types = rows(learning.learned_subject_types(spark, awkward_folder))
    type_by_subject = {
        subject: pred if label is None else label for subject, label, _, pred in types
    }
    assert set(type_by_subject) == {fact[0] for fact in defined("numeric_facts")}
    eligible_subjects = {subject for subject, _ in defined("eligible_profiles")}
    flagged = find_iqr_outliers(defined("numeric_facts"), type_by_subject)
    expected = [outlier for outlier in flagged if outlier[0] not in eligible_subjects]
    assert expected
    assert_same_rows(
        rows(learning.outliers_predicted_types(spark, awkward_folder)), expected
    )


def test_densities(spark, awkward_folder, positions):
    expected = []
    for (cohort, _), scaled in positions.items():
        base_bins = np.floor(
            np.array(list(scaled.values())) / (0.05 * len(scaled) ** -0.2)
        )
        kernel_sums = [
            np.maximum(1 - abs(bins[:, None] - bins) / 4, 0).sum(axis=1) - 1
            for bins in (base_bins // 2**level for level in range(4))
        ]
        log_likelihoods = [
            round(np.log(kernel_sums[level] / 2**level + 0.025).sum(), 6)
            for level in range(4)
        ]
        best_sums = kernel_sums[max(zip(log_likelihoods, range(4)))[1]]
        densities = ((best_sums + 0.2) / (best_sums.mean() + 0.2)).tolist()
        expected += [
            (*fact, cohort, len(scaled), d) for fact, d in zip(scaled, densities)
        ]

    all_densities_df = density_outliers(
        build_graph_detection(spark, awkward_folder), math.inf
    )
    assert_same_rows(rows(all_densities_df), expected)
    low_density_rows = rows(learning.learned_density_outliers(spark, awkward_folder))
    assert_same_rows(low_density_rows, [row for row in expected if row[-1] < 0.02])


def test_joint_scores(spark, awkward_folder, positions):
    single_valued = {}
    for group, scaled in sorted(positions.items()):
        counts = Counter(fact[0] for fact in scaled)
        single_valued[group] = {
            fact[0]: v for fact, v in scaled.items() if counts[fact[0]] == 1
        }

    distances = defaultdict(list)
    for ((cohort, x), xs), ((other_cohort, y), ys) in combinations(
        single_valued.items(), 2
    ):
        points = {
            s: np.array([xs[s], ys[s]])
            for s in xs
            if s in ys and cohort == other_cohort
        }
        inliers = np.array(
            [point for point in points.values() if abs(point).max() <= 3]
        )
        if len(inliers) > 10:
            r = 0.99 * np.corrcoef(inliers.T)[0, 1]
            for subject, point in points.items():
                z = (point - inliers.mean(axis=0)) / np.maximum(
                    inliers.std(axis=0, ddof=1), 0.1
                )
                mahalanobis_sq = float(z @ np.linalg.solve([[1, r], [r, 1]], z))
                distances[subject, cohort].append((mahalanobis_sq, x, y))

    expected = []
    for key, pairs in distances.items():
        score = math.sqrt(sum(pair[0] for pair in pairs) / len(pairs) / 2)
        max_mahalanobis_sq, x, y = max(pairs)
        flagged = len(pairs) * math.exp(-max_mahalanobis_sq / 2) < 0.001
        expected.append(
            (*key, len(pairs), score, x, y, math.sqrt(max_mahalanobis_sq), flagged)
        )
    assert expected
    assert_same_rows(
        rows(learning.learned_joint_outliers(spark, awkward_folder)), expected
    )


def test_every_fact_has_error_score_and_latest_label(spark, awkward_folder):
    query = f"""WITH {sql.load_query_sql("parts/detection")}, {sql.load_query_sql("parts/labels")}
        SELECT subject, property, lexical, label
        FROM facts LEFT JOIN labels USING (subject, property, lexical)"""
    scored = rows(learning.learned_error_scores(spark, awkward_folder))
    assert_same_rows(
        [row[:4] for row in scored], arrow_to_rows(run_sql(awkward_folder, query))
    )
    assert all(0 <= row[-1] <= 1 for row in scored)


def test_clustering_converges_on_full_feature_space_with_large_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(clusters, "_GUESS_FEATURES", 64)
    token_sets = {
        f"s{n}": {
            *(f"K{n % 7}-{k}" for k in range(300)),
            *(f"own{n}-{k}" for k in range(170)),
        }
        for n in range(200)
    }
    subjects_df = make_subject_df(spark, token_sets).selectExpr("*", "1 AS n_numbers")
    assignments = dict(
        rows(clusters.cluster_subjects(Evidence(subjects_df, subjects_df)))
    )
    vocabulary = {
        token: index for index, token in enumerate(set().union(*token_sets.values()))
    }
    assert len(vocabulary) > 2**15
    points = np.zeros((len(token_sets), len(vocabulary)))
    for point, tokens in zip(points, token_sets.values()):
        point[[vocabulary[token] for token in tokens]] = 1
    cluster_ids, labels = np.unique(
        [assignments[s] for s in token_sets], return_inverse=True
    )
    centroids = [
        points[labels == index].mean(axis=0) for index in range(len(cluster_ids))
    ]
    distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert distances[labels, np.arange(len(labels))] == pytest.approx(
        distances.min(axis=0)
    )
    assert (
        distances.min(axis=0).sum()
        <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )
