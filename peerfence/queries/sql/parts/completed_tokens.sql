-- tokens, class_links -> completed_tokens, where a subject's own tokens have 0 steps
completed_tokens AS (
  WITH RECURSIVE parents AS (
    SELECT DISTINCT regexp_extract(class_iri, '[^/]*$') AS child, regexp_extract(parent_iri, '[^/]*$') AS parent
    FROM class_links
    WHERE contains(class_iri, 'http://kg.example/ontology') AND contains(parent_iri, 'http://kg.example/ontology')),
  climb(token, path) AS (
    SELECT DISTINCT token, [token] FROM tokens
    UNION ALL SELECT token, list_append(path, parent) FROM climb JOIN parents ON child = path[-1]
    WHERE NOT list_contains(path, parent))
  SELECT subject, path[-1] AS token, (min(len(path)) - 1)::INTEGER AS n_steps
  FROM tokens JOIN climb USING (token) GROUP BY 1, 2)
