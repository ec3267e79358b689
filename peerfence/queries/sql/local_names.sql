WITH ${stored_evidence}
SELECT subject_name AS subject, predicate_name AS predicate, IF(kind_ok, object, object_name) AS object,
       object_kind, datatype, lang
FROM statements
