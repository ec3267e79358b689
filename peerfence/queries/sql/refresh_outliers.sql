WITH earlier AS (WITH ${detection} FROM outliers),
later AS (WITH ${changes}, graph AS (FROM merged), ${evidence}, ${exact} FROM checked)
SELECT subject, property, lexical,
       CASE WHEN earlier.side IS NULL THEN 'new' WHEN later.side IS NOT NULL THEN 'kept'
            WHEN later.value IS NULL THEN 'deleted' ELSE 'cleared' END AS status,
       IF(later.side IS NULL, NULL, later.cohort_id) AS cohort_id,
       IF(later.side IS NULL, NULL, later.lower) AS lower, IF(later.side IS NULL, NULL, later.upper) AS upper
FROM earlier FULL JOIN later USING (subject, property, lexical)
WHERE earlier.side IS NOT NULL OR later.side IS NOT NULL
