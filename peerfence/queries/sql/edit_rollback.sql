WITH ${alerts},
standing AS (FROM alerts WHERE change_id IN (SELECT last_change_id FROM merged)),
gone AS (
  SELECT *, [${triple}] AS triple
  FROM (WITH graph AS (FROM valid_changes), ${statements} FROM statements)
  WHERE op = 'delete' AND is_fact),
calls AS (
  SELECT 'delete' AS op, triple, change_id FROM standing
  UNION ALL
  SELECT 'add', d.triple, a.change_id
  FROM standing a JOIN gone d
    ON a.changed_at = d.changed_at AND a.editor_id IS NOT DISTINCT FROM d.editor_id
    AND a.subject = d.subject_name AND a.property = d.predicate_name
    AND d.number BETWEEN a.lower AND a.upper
  ANTI JOIN (SELECT [${triple}] AS triple FROM merged) m ON m.triple IS NOT DISTINCT FROM d.triple)
SELECT op, triple[1] AS subject, triple[2] AS predicate, triple[3] AS object, triple[4] AS object_kind,
       triple[5] AS datatype, triple[6] AS lang, min(change_id) AS alert_id
FROM calls GROUP BY op, triple
