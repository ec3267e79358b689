WITH ${stored_evidence}
SELECT id1 AS inner_id, id2 AS outer_id, size2 - size1 AS n_missing, jaccard
FROM token_overlaps WHERE shared = size1 AND size1 < size2
