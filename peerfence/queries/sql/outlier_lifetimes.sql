WITH ${alerts},
deletes AS (SELECT *, [${triple}] AS triple FROM valid_changes WHERE op = 'delete')
SELECT a.change_id, a.changed_at, d.change_id AS removal_id,
       (epoch_us(d.changed_at) - epoch_us(a.changed_at)) // 1000000 AS seconds_alive,
       a.editor_id = d.editor_id AS same_editor
FROM alerts a LEFT JOIN deletes d
  ON a.triple IS NOT DISTINCT FROM d.triple
  AND (d.changed_at > a.changed_at OR d.changed_at = a.changed_at AND d.change_id > a.change_id)
QUALIFY row_number() OVER (PARTITION BY a.change_id ORDER BY d.changed_at, d.change_id) = 1
