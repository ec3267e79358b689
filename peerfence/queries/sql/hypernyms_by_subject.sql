WITH ${stored_evidence}
SELECT subject, string_agg(DISTINCT token, ' ' ORDER BY token) AS tokens
FROM (SELECT subject_name AS subject, object_name || 'hypernym' AS token FROM statements WHERE is_hypernym)
GROUP BY subject
