WITH ${stored_evidence}
SELECT subject_name AS subject, object_name || 'hypernym' AS token FROM statements WHERE is_hypernym
