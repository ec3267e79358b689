WITH ${stored_evidence}, ${vocabulary}, ${slots}
SELECT token, slot, count(*) OVER (PARTITION BY slot) AS n_tokens, n_subjects
FROM vocabulary JOIN slots USING (token) QUALIFY n_tokens > 1
