WITH ${stored_evidence},
uses AS (
  SELECT 'subject' AS term_role, subject_name AS local_name, subject AS term FROM statements
  UNION ALL SELECT 'predicate', predicate_name, predicate FROM statements
  UNION ALL SELECT 'type', object_name, object FROM statements WHERE is_type)
SELECT term_role, local_name, count(DISTINCT term) AS n_terms, min(term) AS least_term, count(*) AS n_rows
FROM uses GROUP BY ALL HAVING n_terms > 1
