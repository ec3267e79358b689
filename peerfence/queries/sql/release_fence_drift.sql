WITH later AS (WITH ${dump_evidence} FROM facts),
${detection},
refitted AS (
  WITH grouped AS (SELECT cohort_id AS group_id, property, value FROM later JOIN cohorts USING (subject)),
  ${fences}
  FROM fences)
SELECT group_id AS cohort_id, property, old.n AS old_n, new.n AS new_n,
       old.q1 AS old_q1, old.q3 AS old_q3, new.q1 AS new_q1, new.q3 AS new_q3,
       greatest(abs(new.q1 - old.q1), abs(new.q3 - old.q3)) / nullif(old.iqr, 0) AS shift,
       new.q1 < old.lower OR new.q3 > old.upper AS drifted
FROM fences old JOIN refitted new USING (group_id, property)
