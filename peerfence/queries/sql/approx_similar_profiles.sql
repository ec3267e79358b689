WITH ${stored_evidence}
SELECT id1, id2, 1 - jaccard AS distance FROM token_overlaps WHERE id1 < id2 AND 1 - jaccard < 0.45::DOUBLE
