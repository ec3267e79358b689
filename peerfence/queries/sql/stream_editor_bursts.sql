WITH ${alerts},
pauses AS (
  SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (PARTITION BY editor_id ORDER BY changed_at)
            > 3600000000 AS after_pause
  FROM alerts WHERE editor_id IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY editor_id ORDER BY changed_at) AS burst_no
  FROM pauses)
SELECT editor_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_alerts,
       count(DISTINCT subject) AS n_subjects
FROM numbered GROUP BY editor_id, burst_no
