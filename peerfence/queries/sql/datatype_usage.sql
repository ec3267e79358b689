WITH ${stored_evidence}
SELECT predicate, coalesce(datatype, '(none)') AS datatype, count(*) AS n_rows,
       count(*) FILTER (number_ok) AS n_numbers,
       count(*) / sum(count(*)) OVER (PARTITION BY predicate) AS share,
       bool_and(datatype_ok AND predicate_ok) AS accepted
FROM statements WHERE kind_ok GROUP BY 1, 2
