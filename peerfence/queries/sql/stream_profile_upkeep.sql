WITH ${changes},
edited AS (WITH graph AS (FROM valid_changes), ${evidence} SELECT subject FROM profiles),
earlier AS (WITH ${stored_evidence} FROM profiles),
later AS (WITH graph AS (FROM merged), ${evidence} FROM profiles)
SELECT subject, coalesce(array_to_string(earlier.token_list, ' '), '') AS old_tokens,
       coalesce(array_to_string(later.token_list, ' '), '') AS new_tokens,
       earlier.token_list IS DISTINCT FROM later.token_list AS changed
FROM edited LEFT JOIN earlier USING (subject) LEFT JOIN later USING (subject)
