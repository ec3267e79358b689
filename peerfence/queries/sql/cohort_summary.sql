WITH ${detection},
core AS (
  SELECT cohort_id, string_agg(token, ' ' ORDER BY token) AS core_tokens
  FROM (SELECT cohort_id, token FROM cohorts JOIN tokens USING (subject)
        GROUP BY cohort_id, cohort_size, token HAVING count(*) = cohort_size)
  GROUP BY cohort_id)
SELECT cohort_id, count(DISTINCT subject) AS n_subjects, count(DISTINCT profile_id) AS n_profiles,
       coalesce(any_value(core_tokens), '') AS core_tokens,
       string_agg(DISTINCT property, ' ' ORDER BY property) AS properties,
       count(*) AS n_facts, count(n) AS n_tested, count(side) AS n_outliers
FROM checked JOIN eligible USING (subject) LEFT JOIN core USING (cohort_id) GROUP BY cohort_id
