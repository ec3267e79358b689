links AS (
  SELECT subject_name AS a, object_name AS b FROM statements
  WHERE predicate = 'http://std.example/owl#sameAs' AND object_kind <> 'literal'),
${components}
