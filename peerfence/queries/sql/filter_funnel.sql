WITH ${detection},
stages(stage_no, stage, n_left) AS (
  SELECT 1, 'input', count(*) FROM triples
  UNION ALL SELECT 2, 'kind', count(*) FROM statements WHERE kind_ok
  UNION ALL SELECT 3, 'datatype', count(*) FROM statements WHERE kind_ok AND datatype_ok
  UNION ALL SELECT 4, 'predicate', count(*) FROM statements WHERE claims_number
  UNION ALL SELECT 5, 'number', count(*) FROM statements WHERE is_fact
  UNION ALL SELECT 6, 'distinct', count(*) FROM facts
  UNION ALL SELECT 7, 'profiled', count(*) FROM facts JOIN profiles USING (subject)
  UNION ALL SELECT 8, 'tested', count(n) FROM checked
  UNION ALL SELECT 9, 'outlier', count(*) FROM outliers)
SELECT *, coalesce(lag(n_left) OVER (ORDER BY stage_no) - n_left, 0) AS n_dropped FROM stages
