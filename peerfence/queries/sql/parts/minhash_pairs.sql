-- items (profile_id, item) -> sketches, pairs
sketches AS (
  SELECT profile_id, table_no, count(*) AS size, min(((1 + item::BIGINT) * a + b) % 2038074743) AS minhash
  FROM items, (VALUES (0, 752863889, 5076042), (1, 216120254, 1887857016),
                      (2, 743919285, 1577000704)) hashes(table_no, a, b)
  GROUP BY ALL),
agreeing AS (
  SELECT DISTINCT a.profile_id AS id1, b.profile_id AS id2, a.size + b.size AS sizes
  FROM sketches a JOIN sketches b USING (table_no, minhash)),
item_overlaps AS (
  SELECT a.profile_id AS id1, b.profile_id AS id2, count(*) AS shared
  FROM items a JOIN items b USING (item) GROUP BY ALL),
distances AS (
  SELECT id1, id2, 1 - shared / (sizes - shared) AS distance,
         a.n_subjects * (b.n_subjects - (id1 = id2)::INTEGER) AS n_subject_pairs
  FROM agreeing JOIN item_overlaps USING (id1, id2)
  JOIN distinct_profiles a ON a.profile_id = id1 JOIN distinct_profiles b ON b.profile_id = id2),
pairs AS (FROM distances WHERE n_subject_pairs > 0 AND distance < (SELECT max_distance FROM options))
