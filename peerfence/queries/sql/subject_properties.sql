WITH ${stored_evidence}
SELECT subject_name AS subject, predicate_name AS property
FROM statements WHERE claims_number AND looks_numeric
