WITH ${detection}, ${labels},
tried AS (
  SELECT *, value < q1 - k_tenths / 10 * iqr OR value > q3 + k_tenths / 10 * iqr AS flagged
  FROM labelled, unnest([10, 15, 20, 30, 50, 100]) ks(k_tenths) WHERE n IS NOT NULL),
scored AS (
  SELECT property, k_tenths, count(*) AS n_labelled,
         2 * count(*) FILTER (flagged AND label = 'wrong')
           / (count(*) FILTER (flagged) + count(*) FILTER (label = 'wrong')) AS f1
  FROM tried GROUP BY ALL HAVING bool_or(label = 'wrong'))
SELECT *, max(f1) FILTER (k_tenths = 15) OVER (PARTITION BY property) AS default_f1 FROM scored
QUALIFY row_number() OVER (PARTITION BY property ORDER BY f1 DESC, abs(k_tenths - 15), k_tenths) = 1
