WITH earlier AS (WITH ${detection} FROM cohorts),
later AS (WITH ${dump_evidence}, ${exact} FROM cohorts),
moves AS (
  SELECT earlier.cohort_id AS old_cohort_id, later.cohort_id AS new_cohort_id, count(*) AS n_subjects,
         earlier.cohort_size AS old_size, later.cohort_size AS new_size
  FROM earlier JOIN later USING (subject) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY old_cohort_id ORDER BY n_subjects DESC, new_cohort_id) = 1 AS successor
FROM moves
