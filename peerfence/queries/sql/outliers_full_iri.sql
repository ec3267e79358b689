WITH graph AS (FROM triples),
statements AS (
  WITH ${statements}
  SELECT * REPLACE (subject AS subject_name, predicate AS predicate_name, object AS object_name)
  FROM statements),
${facts}, ${tokens}, ${profiles}, ${exact}
SELECT * EXCLUDE (q1, q3, iqr, side) FROM outliers
