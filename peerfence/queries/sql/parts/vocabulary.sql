-- profile_tokens -> vocabulary
vocabulary AS (
  SELECT token, (row_number() OVER (ORDER BY sum(n_subjects) DESC, token) - 1)::INTEGER AS token_index,
         sum(n_subjects)::BIGINT AS n_subjects
  FROM profile_tokens GROUP BY token)
