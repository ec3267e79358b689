WITH ${stored_evidence},
types AS (
  SELECT *, count(*) OVER (PARTITION BY token) AS n_subjects
  FROM tokens WHERE NOT contains(token, 'hypernym')),
covering AS (
  SELECT wide.token, wide.n_subjects FROM types wide JOIN types narrow USING (subject)
  WHERE narrow.n_subjects < wide.n_subjects
  GROUP BY wide.token, wide.n_subjects, narrow.token, narrow.n_subjects
  HAVING 10 * count(*) >= 9 * narrow.n_subjects)
SELECT token, n_subjects, n_subjects / (SELECT count(*) FROM profiles) AS share,
       count(*) AS n_narrower, token IN ${supertypes} AS listed
FROM covering GROUP BY token, n_subjects
