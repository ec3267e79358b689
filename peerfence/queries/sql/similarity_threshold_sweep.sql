WITH ${stored_evidence}
FROM (WITH options AS (SELECT 50 / 100 AS min_similarity, 10 AS size_limit), ${sweep_row})
UNION ALL FROM (WITH options AS (SELECT 60 / 100 AS min_similarity, 10 AS size_limit), ${sweep_row})
UNION ALL FROM (WITH options AS (SELECT 70 / 100 AS min_similarity, 10 AS size_limit), ${sweep_row})
UNION ALL FROM (WITH options AS (SELECT 80 / 100 AS min_similarity, 10 AS size_limit), ${sweep_row})
UNION ALL FROM (WITH options AS (SELECT 90 / 100 AS min_similarity, 10 AS size_limit), ${sweep_row})
