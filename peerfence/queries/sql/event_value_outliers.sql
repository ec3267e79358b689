WITH ${default_options},
grouped AS (SELECT *, user_id AS group_id, event_type AS property FROM events WHERE isfinite(value)),
${fences}
SELECT event_id, user_id, event_type, value, n, lower, upper
FROM grouped JOIN fences
  ON fences.group_id IS NOT DISTINCT FROM user_id AND fences.property IS NOT DISTINCT FROM event_type
WHERE value < lower OR value > upper
