WITH ${stored_evidence}
SELECT subject, predicate, object, datatype, IF(looks_numeric, 'unparsable', 'not_numeric') AS reason,
       count(*) AS n_rows
FROM statements WHERE claims_number AND NOT number_ok GROUP BY ALL
