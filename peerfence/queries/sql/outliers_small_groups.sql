WITH ${detection},
pools AS (
  SELECT group_id, facts.property, value
  FROM quartiles JOIN pairs ON id1 = group_id JOIN eligible ON profile_id = id2
  JOIN facts ON facts.subject = eligible.subject AND facts.property = quartiles.property
  WHERE n <= 10)
SELECT facts.*, cohort_id, n, lower, upper
FROM facts JOIN cohorts USING (subject)
JOIN (WITH grouped AS (FROM pools), ${fences} FROM fences) pooled
  ON group_id = cohort_id AND pooled.property = facts.property
WHERE value < lower OR value > upper
