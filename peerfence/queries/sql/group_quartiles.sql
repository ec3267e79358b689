WITH ${detection} SELECT group_id AS cohort_id, property, n, q1, q3 FROM quartiles
