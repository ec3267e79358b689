-- facts, eligible, pairs -> neighbourhoods, cohorts, fences, checked, outliers
neighbourhoods AS (
  SELECT id1 AS profile_id, list(id2 ORDER BY id2) AS neighbours, sum(n_subjects)::BIGINT AS n_neighbours
  FROM (SELECT id1, id2 FROM pairs UNION SELECT id1, id1 FROM pairs)
  JOIN distinct_profiles ON id2 = profile_id GROUP BY id1),
cohorts AS (
  SELECT subject, cohort_id, count(*) OVER (PARTITION BY cohort_id) AS cohort_size, n_neighbours
  FROM eligible
  JOIN (SELECT *, min(profile_id) OVER (PARTITION BY neighbours) AS cohort_id FROM neighbourhoods)
  USING (profile_id)),
grouped AS (SELECT cohort_id AS group_id, property, value FROM facts JOIN cohorts USING (subject)),
${fences},
checked AS (
  SELECT facts.*, cohort_id, n, q1, q3, iqr, lower, upper,
         CASE WHEN value < lower THEN 'low' WHEN value > upper THEN 'high' END AS side
  FROM facts LEFT JOIN cohorts USING (subject)
  LEFT JOIN fences ON group_id = cohort_id AND fences.property = facts.property),
outliers AS (FROM checked WHERE side IS NOT NULL)
