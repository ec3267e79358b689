WITH ${detection}
SELECT property, count(*) AS n_facts, count(*) FILTER (token_list IS NULL) AS n_no_profile,
       count(*) FILTER (cohort_id IS NOT NULL AND n IS NULL) AS n_small_group, count(n) AS n_tested,
       count(*) FILTER (side = 'low') AS n_low, count(*) FILTER (side = 'high') AS n_high,
       count(side) / nullif(count(n), 0) AS outlier_rate
FROM checked LEFT JOIN profiles USING (subject) GROUP BY property
