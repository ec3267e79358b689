-- statements -> tokens
tokens AS (
  SELECT DISTINCT subject_name AS subject, object_name || IF(is_hypernym, 'hypernym', '') AS token
  FROM statements WHERE is_type OR is_hypernym)
