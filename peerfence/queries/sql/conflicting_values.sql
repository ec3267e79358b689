WITH ${detection}
SELECT subject, property, count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       IF(count(n) > 0, count(DISTINCT value) FILTER (side IS NULL), NULL) AS n_inside,
       IF(n_inside = 1, min(value) FILTER (side IS NULL), NULL) AS settled_value
FROM checked GROUP BY subject, property HAVING n_values > 1
