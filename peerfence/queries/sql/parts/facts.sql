-- statements -> facts
facts AS (
  SELECT DISTINCT subject_name AS subject, predicate_name AS property, object AS lexical, number AS value
  FROM statements WHERE is_fact)
