WITH graph AS (FROM triples), ${statements},
facts AS (
  SELECT subject_name AS subject, predicate_name AS property, object AS lexical,
         min(datatype) AS datatype, number * factor AS value
  FROM statements JOIN unit_datatypes USING (datatype)
  WHERE kind_ok AND predicate_ok AND number_ok AND isfinite(number * factor)
  GROUP BY 1, 2, 3, number, factor),
${tokens}, ${profiles}, ${exact}
SELECT * EXCLUDE (q1, q3, iqr, side) FROM outliers
