WITH ${stored_evidence},
flags AS (
  SELECT *, 'exact' AS method FROM (WITH ${exact} FROM outliers)
  UNION ALL SELECT *, 'hashing' FROM (WITH ${hashing} FROM outliers)
  UNION ALL SELECT *, 'vocabulary' FROM (WITH ${by_vocabulary} FROM outliers))
SELECT subject, property, lexical, bool_or(method = 'exact') AS by_exact,
       bool_or(method = 'hashing') AS by_hashing, bool_or(method = 'vocabulary') AS by_vocabulary,
       count(*)::INTEGER AS n_methods
FROM flags GROUP BY ALL
