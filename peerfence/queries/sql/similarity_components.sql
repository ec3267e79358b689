WITH ${detection},
links AS (SELECT id1 AS a, id2 AS b FROM token_overlaps WHERE jaccard > 0.6::DOUBLE),
${components}
SELECT profile_id, component AS component_id, count(*) OVER family AS n_profiles,
       (sum(n_subjects) OVER family)::BIGINT AS n_subjects, count(DISTINCT cohort_id) OVER family AS n_cohorts
FROM components JOIN distinct_profiles ON profile_id = node JOIN cohorts ON subject = node
WINDOW family AS (PARTITION BY component)
