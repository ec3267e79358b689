-- facts, tokens -> profiles, eligible, distinct_profiles, profile_tokens, token_overlaps
profiles AS (SELECT subject, list(token ORDER BY token) AS token_list FROM tokens GROUP BY subject),
eligible AS (
  SELECT *, min(subject) OVER (PARTITION BY token_list) AS profile_id
  FROM profiles WHERE subject IN (SELECT subject FROM facts)),
distinct_profiles AS (SELECT profile_id, token_list, count(*) AS n_subjects FROM eligible GROUP BY ALL),
profile_tokens AS (
  SELECT profile_id, n_subjects, len(token_list) AS size, unnest(token_list) AS token,
         md5(nullif([t FOR t IN token_list IF contains(t, 'hypernym')], [])::VARCHAR) AS hypernyms
  FROM distinct_profiles),
token_overlaps AS (
  SELECT a.profile_id AS id1, b.profile_id AS id2, a.n_subjects AS n1, b.n_subjects AS n2,
         a.size AS size1, b.size AS size2, count(*) AS shared,
         count(*) / (a.size + b.size - count(*)) AS jaccard,
         IF(bool_or(a.hypernyms = b.hypernyms), 1, jaccard) AS similarity
  FROM profile_tokens a JOIN profile_tokens b USING (token) GROUP BY 1, 2, 3, 4, 5, 6)
