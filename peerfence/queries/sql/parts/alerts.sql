-- triples, triple_changes -> adds, alerts
${detection}, ${changes},
adds AS (
  SELECT change_id, changed_at, editor_id, subject_name AS subject, predicate_name AS property,
         object AS lexical, number AS value, cohort_id, lower, upper,
         [stated.subject, predicate, object, object_kind, datatype, lang] AS triple
  FROM (WITH graph AS (FROM valid_changes), ${statements} FROM statements) stated
  LEFT JOIN cohorts ON cohorts.subject = subject_name
  LEFT JOIN fences ON group_id = cohort_id AND fences.property = predicate_name
  WHERE op = 'add' AND is_fact),
alerts AS (FROM adds WHERE value < lower OR value > upper)
