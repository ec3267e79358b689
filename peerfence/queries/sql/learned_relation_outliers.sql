WITH ${detection},
single AS (
  SELECT subject, cohort_id, property, min(value) AS value FROM facts JOIN cohorts USING (subject)
  GROUP BY ALL HAVING count(*) = 1 AND min(value) > 0),
points AS (
  SELECT subject, cohort_id, a.property AS property_x, b.property AS property_y,
         ln(a.value) AS x, ln(b.value) AS y
  FROM single a JOIN single b USING (subject, cohort_id) WHERE a.property < b.property),
fitted AS (
  SELECT *, count(*) OVER pair AS n, regr_intercept(y, x) OVER pair + regr_slope(y, x) OVER pair * x AS fit
  FROM points WINDOW pair AS (PARTITION BY cohort_id, property_x, property_y)
  QUALIFY n > 10 AND count(DISTINCT x) OVER pair > 1 AND count(DISTINCT y) OVER pair > 1)
SELECT subject, property_x, property_y, cohort_id, n, exp(fit) AS expected_y, y - fit AS residual
FROM fitted
QUALIFY abs(residual) > greatest(
  0.000001, 3 * sqrt(sum(pow(y - fit, 2)) OVER (PARTITION BY cohort_id, property_x, property_y) / (n - 2)))
