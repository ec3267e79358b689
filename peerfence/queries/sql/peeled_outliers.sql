WITH ${detection},
fits AS (
  WITH RECURSIVE fit AS (
    SELECT group_id, property, 1 AS round_no, x, n, ${quartile_columns} FROM sorted_groups WHERE n > 10
    UNION ALL
    SELECT group_id, property, round_no + 1, x, n, ${quartile_columns}
    FROM (SELECT group_id, property, round_no, inside AS x, len(inside) AS n, len(inside) < n AS shrunk
          FROM (SELECT *, [v FOR v IN x IF v BETWEEN lower AND upper] AS inside FROM fit))
    WHERE shrunk AND n > 10)
  SELECT group_id AS cohort_id, property, n, lower, upper, round_no FROM fit)
SELECT facts.*, cohort_id, n, lower, upper, round_no
FROM facts JOIN cohorts USING (subject) JOIN fits USING (cohort_id, property)
WHERE value < lower OR value > upper
QUALIFY round_no = min(round_no) OVER (PARTITION BY subject, property, lexical)
