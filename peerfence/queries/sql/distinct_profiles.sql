WITH ${stored_evidence}
SELECT profile_id, array_to_string(token_list, ' ') AS tokens,
       count(DISTINCT subject) AS n_subjects, count(*) AS n_facts
FROM eligible JOIN facts USING (subject) GROUP BY profile_id, token_list
