WITH ${stored_evidence}
SELECT subject, string_agg(token, ' ' ORDER BY token) AS tokens,
       count(*) FILTER (NOT contains(token, 'hypernym')) AS n_types,
       count(*) FILTER (contains(token, 'hypernym')) AS n_hypernyms
FROM tokens GROUP BY subject
