WITH ${alerts},
starts AS (
  SELECT subject, property, min(value) AS start FROM facts GROUP BY ALL HAVING count(DISTINCT value) = 1)
SELECT change_id, changed_at, subject, property,
       coalesce(lag(value) OVER (PARTITION BY subject, property ORDER BY changed_at, change_id), start)
         AS previous_value,
       value
FROM adds LEFT JOIN starts USING (subject, property)
QUALIFY abs(value) > 5 * abs(previous_value) OR abs(previous_value) > 5 * abs(value)
  OR sign(value) * sign(previous_value) < 0
