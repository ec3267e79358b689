-- fact_reviews, checked -> labelled
labels AS (
  SELECT regexp_extract(subject, '[^/]*$') AS subject, regexp_extract(predicate, '[^/]*$') AS property,
         object AS lexical, last(verdict ORDER BY reviewed_at, review_id) AS label
  FROM fact_reviews WHERE verdict IN ('wrong', 'right') GROUP BY 1, 2, 3),
labelled AS (FROM checked JOIN labels USING (subject, property, lexical))
