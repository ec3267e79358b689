WITH ${dump_evidence}
SELECT subject_name AS subject, predicate_name AS property, object AS lexical, number AS value,
       count(*) AS n_lines
FROM statements WHERE is_fact GROUP BY 1, 2, 3, 4
