WITH ${stored_evidence}
SELECT subject, count(*) AS n_facts, string_agg(DISTINCT property, ' ' ORDER BY property) AS properties
FROM facts GROUP BY subject
