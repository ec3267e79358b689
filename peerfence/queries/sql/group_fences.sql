WITH ${detection} SELECT group_id AS cohort_id, * EXCLUDE (group_id) FROM fences
