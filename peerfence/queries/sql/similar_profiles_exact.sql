WITH ${detection} SELECT id1, id2, jaccard, similarity, n1 * n2 AS n_subject_pairs FROM pairs
