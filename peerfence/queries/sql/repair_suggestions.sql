WITH ${detection},
attempts AS (
  SELECT *, unnest(range(9)) AS preference,
         unnest(['negate', 'div_10', 'mul_10', 'div_100', 'mul_100', 'div_1000', 'mul_1000',
                 'div_1000000', 'mul_1000000']) AS repair,
         unnest([-value, value / 10, value * 10, value / 100, value * 100, value / 1000, value * 1000,
                 value / 1000000, value * 1000000]) AS repaired_value
  FROM outliers),
best AS (
  SELECT subject, property, lexical, repair, repaired_value
  FROM attempts WHERE repaired_value BETWEEN lower AND upper
  QUALIFY row_number() OVER (PARTITION BY subject, property, lexical
                             ORDER BY abs(repaired_value - (q1 + q3) / 2), preference) = 1)
SELECT subject, property, lexical, value, repair, repaired_value
FROM outliers LEFT JOIN best USING (subject, property, lexical)
