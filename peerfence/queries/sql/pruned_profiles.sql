WITH ${stored_evidence}
SELECT subject, string_agg(token, ' ' ORDER BY token) FILTER (token NOT IN ${supertypes}) AS tokens,
       count(*) FILTER (token IN ${supertypes}) AS n_removed
FROM tokens GROUP BY subject HAVING n_removed < count(*)
