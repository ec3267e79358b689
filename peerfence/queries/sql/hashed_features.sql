WITH ${stored_evidence}, ${slots}
SELECT subject, slot, count(*) AS n_tokens
FROM eligible JOIN tokens USING (subject) JOIN slots USING (token) GROUP BY ALL
