WITH ${detection},
links AS (
  SELECT *, count(*) OVER (PARTITION BY source) AS degree
  FROM (SELECT DISTINCT subject_name AS source, object_name AS target FROM statements
        WHERE object_kind = 'iri' AND subject_name <> object_name
          AND predicate NOT IN ('http://std.example/rdf#type', 'http://lex.example/hypernym'))),
nodes AS (
  SELECT node, node NOT IN (SELECT source FROM links) AS dangles
  FROM (SELECT subject_name AS node FROM statements UNION SELECT target FROM links)),
ranks AS (
  WITH RECURSIVE ranked AS (
    SELECT 0 AS step, node, dangles, 1::DOUBLE AS importance FROM nodes
    UNION ALL
    SELECT step + 1, node, dangles,
           0.15 + 0.85 * (coalesce(received, 0) + avg(IF(dangles, importance, 0)) OVER ())
    FROM ranked LEFT JOIN (
      SELECT target AS node, sum(importance / degree) AS received
      FROM ranked JOIN links ON source = node GROUP BY target) USING (node)
    WHERE step < 20)
  SELECT node AS subject, importance FROM ranked WHERE step = 20)
SELECT subject, count(*) AS n_outliers, importance FROM outliers JOIN ranks USING (subject) GROUP BY ALL
