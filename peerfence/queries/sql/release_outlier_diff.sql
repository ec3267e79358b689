WITH states AS (
  SELECT *, CASE WHEN side IS NOT NULL THEN 'outlier' WHEN n IS NULL THEN 'untested' ELSE 'inside' END AS state
  FROM (SELECT *, true AS is_old FROM (WITH ${detection} FROM checked)
        UNION ALL SELECT *, false FROM (WITH ${dump_evidence}, ${exact} FROM checked)))
SELECT subject, property, lexical, coalesce(min(state) FILTER (is_old), 'absent') AS old_state,
       coalesce(min(state) FILTER (NOT is_old), 'absent') AS new_state
FROM states GROUP BY ALL HAVING count(side) > 0
