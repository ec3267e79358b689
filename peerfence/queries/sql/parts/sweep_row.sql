${exact_pairs}, ${outliers}
SELECT (SELECT round(100 * min_similarity)::INTEGER FROM options) AS threshold_pct,
       (SELECT count(*) FROM pairs) AS n_profile_pairs,
       (SELECT count(DISTINCT cohort_id) FROM cohorts) AS n_cohorts,
       (SELECT count(*) FROM fences) AS n_groups,
       count(n) AS n_tested, count(side) AS n_outliers
FROM checked
