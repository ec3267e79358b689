WITH ${detection}
SELECT facts.*, cohort_id, count(*) OVER (PARTITION BY cohort_id, property) AS n, n > 10 AS tested
FROM facts JOIN cohorts USING (subject)
