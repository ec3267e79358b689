WITH ${detection},
expected AS (
  SELECT cohort_id, property, count(DISTINCT subject) AS n_stating
  FROM checked JOIN cohorts USING (subject, cohort_id) WHERE n IS NOT NULL
  GROUP BY cohort_id, property HAVING 4 * n_stating >= 3 * max(cohort_size)),
literals AS (
  SELECT DISTINCT string_split(subject, '/')[-1] AS subject,
         string_split(predicate, '/')[-1] AS property, 'unusable' AS reason
  FROM triples WHERE object_kind = 'literal'),
medians AS (
  SELECT group_id AS cohort_id, property,
         x[(n + 1) // 2] + (n + 1) % 2 / 2 * (x[n // 2 + 1] - x[(n + 1) // 2]) AS estimate
  FROM sorted_groups)
SELECT subject, property, cohort_id, cohort_size, n_stating, coalesce(reason, 'absent') AS reason, estimate
FROM cohorts JOIN expected USING (cohort_id) JOIN medians USING (cohort_id, property)
LEFT JOIN literals USING (subject, property) ANTI JOIN facts USING (subject, property)
