WITH later AS (WITH ${dump_evidence} FROM facts LEFT JOIN profiles USING (subject)),
${detection},
placed AS (
  SELECT added.subject, property, lexical, value, coalesce(own.cohort_id, alike.cohort_id) AS cohort_id
  FROM (FROM later ANTI JOIN facts USING (subject, property, lexical)) added
  LEFT JOIN cohorts own ON own.subject = added.subject
  LEFT JOIN distinct_profiles USING (token_list)
  LEFT JOIN cohorts alike ON alike.subject = profile_id)
SELECT placed.*, CASE WHEN value < lower THEN 'low' WHEN value > upper THEN 'high'
                      WHEN n IS NULL THEN 'untested' ELSE 'inside' END AS verdict
FROM placed LEFT JOIN fences ON group_id = cohort_id AND fences.property = placed.property
