WITH ${stored_evidence}, ${default_options},
grouped AS (
  SELECT token AS group_id, facts.* FROM facts JOIN tokens USING (subject)
  WHERE NOT contains(token, 'hypernym')),
${fences}
SELECT subject, property, lexical, value, count(*) AS n_tested,
       count(*) FILTER (value < lower OR value > upper) AS n_flagging,
       first(group_id ORDER BY n, group_id) FILTER (value < lower OR value > upper) AS narrowest_type
FROM grouped JOIN fences USING (group_id, property) GROUP BY ALL HAVING n_flagging > 0
