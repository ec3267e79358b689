WITH ${stored_evidence}
SELECT subject_name AS subject, string_agg(DISTINCT object_name, ' ' ORDER BY object_name) AS tokens
FROM statements WHERE is_type GROUP BY 1
