WITH ${detection},
overall AS (
  WITH grouped AS (SELECT 0 AS group_id, * FROM facts), ${fences}
  SELECT property, lower AS global_lower, upper AS global_upper FROM fences)
SELECT subject, property, lexical, value,
       CASE WHEN side IS NULL THEN IF(n IS NULL, 'global_untested', 'cleared_by_cohort')
            WHEN value BETWEEN global_lower AND global_upper THEN 'cohort_only' ELSE 'both' END AS finding,
       global_lower, global_upper
FROM checked JOIN overall USING (property)
WHERE side IS NOT NULL OR value NOT BETWEEN global_lower AND global_upper
