WITH ${stored_evidence}
SELECT id1 AS profile_id,
       (row_number() OVER (PARTITION BY id1 ORDER BY jaccard DESC, n2 DESC, id2))::INTEGER AS rank_no,
       id2 AS other_id, jaccard
FROM token_overlaps WHERE id1 <> id2 QUALIFY rank_no <= 5
