WITH ${detection} SELECT group_id AS cohort_id, property, n FROM quartiles
