WITH ${stored_evidence}
SELECT (10 * shared // (size1 + size2 - shared))::INTEGER AS band, count(*) AS n_true,
       count(hashed.distance) AS n_hashing, count(indexed.distance) AS n_vocabulary,
       avg(1 - pow(1 - jaccard, 3)) AS expected_recall
FROM token_overlaps
LEFT JOIN (WITH ${hashing} FROM pairs) hashed USING (id1, id2)
LEFT JOIN (WITH ${by_vocabulary} FROM pairs) indexed USING (id1, id2)
WHERE id1 < id2 AND 1 - jaccard < 0.45::DOUBLE GROUP BY band
