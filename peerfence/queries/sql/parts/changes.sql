-- triples, triple_changes -> valid_changes, merged
valid_changes AS (
  SELECT DISTINCT * FROM triple_changes
  WHERE op IN ('add', 'delete') AND changed_at IS NOT NULL AND subject IS NOT NULL
    AND predicate IS NOT NULL AND object IS NOT NULL AND object_kind IS NOT NULL),
merged AS (
  SELECT ${triple}, change_id AS last_change_id
  FROM (SELECT *, 'add' AS op FROM triples UNION ALL BY NAME FROM valid_changes)
  QUALIFY op = 'add'
    AND row_number() OVER (PARTITION BY ${triple} ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
