WITH fitted AS (WITH ${stored_evidence}, ${vocabulary} FROM vocabulary), ${dump_evidence}
SELECT subject, coalesce(string_agg(token_index, ' ' ORDER BY token_index), '') AS indices,
       count(token_index) AS n_known, count(*) - count(token_index) AS n_unknown
FROM eligible JOIN tokens USING (subject) LEFT JOIN fitted USING (token) GROUP BY subject
