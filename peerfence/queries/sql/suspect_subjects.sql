WITH ${detection}
SELECT subject, cohort_id, count(DISTINCT property) AS n_tested,
       count(DISTINCT property) FILTER (side IS NOT NULL) AS n_flagged,
       string_agg(DISTINCT property, ' ' ORDER BY property) FILTER (side IS NOT NULL) AS properties
FROM checked WHERE n IS NOT NULL GROUP BY ALL HAVING n_flagged >= 2 AND 2 * n_flagged >= n_tested
