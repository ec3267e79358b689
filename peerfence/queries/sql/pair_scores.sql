WITH ${stored_evidence},
compared AS (
  SELECT pair_id, len(a.token_list) AS size1, len(b.token_list) AS size2,
         len(list_intersect(a.token_list, b.token_list)) AS shared,
         [t FOR t IN a.token_list IF contains(t, 'hypernym')] AS hypernyms1,
         [t FOR t IN b.token_list IF contains(t, 'hypernym')] AS hypernyms2
  FROM candidate_pairs
  JOIN profiles a ON a.subject = regexp_extract(iri1, '[^/]*$')
  JOIN profiles b ON b.subject = regexp_extract(iri2, '[^/]*$'))
SELECT pair_id, shared / (size1 + size2 - shared) AS jaccard,
       IF(hypernyms1 = hypernyms2 AND len(hypernyms1) > 0, 1, jaccard) AS similarity,
       shared = least(size1, size2) AS contained
FROM candidate_pairs LEFT JOIN compared USING (pair_id)
