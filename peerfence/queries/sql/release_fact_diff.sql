WITH earlier AS (WITH ${stored_evidence} SELECT DISTINCT subject, property, value FROM facts),
later AS (WITH ${dump_evidence} SELECT DISTINCT subject, property, value FROM facts),
counts AS (
  SELECT subject, property, count(earlier.value) AS n_old, count(later.value) AS n_new,
         count(earlier.value = later.value) AS n_common
  FROM earlier FULL JOIN later USING (subject, property, value) GROUP BY ALL)
SELECT subject, property,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS status,
       n_old, n_new, n_common
FROM counts WHERE n_old <> n_common OR n_new <> n_common
