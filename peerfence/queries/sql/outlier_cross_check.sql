WITH ${detection}, ${same_as},
clustered AS (SELECT * FROM facts JOIN components ON node = subject)
SELECT o.subject, o.property, o.lexical, count(w.value) AS n_witnesses,
       count(*) FILTER (abs(w.value - o.value) <= 0.05::DOUBLE * abs(o.value)) AS n_agreeing,
       CASE WHEN n_agreeing > 0 THEN 'confirmed' WHEN n_witnesses > 0 THEN 'contradicted'
            ELSE 'unchecked' END AS verdict
FROM outliers o LEFT JOIN components c ON c.node = o.subject
LEFT JOIN clustered w ON w.component = c.component AND w.property = o.property AND w.subject <> o.subject
GROUP BY 1, 2, 3
