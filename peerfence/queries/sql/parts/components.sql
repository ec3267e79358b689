-- links (a, b) -> components
components AS (
  WITH RECURSIVE both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
  reach(node, origin) AS (
    SELECT a, a FROM both_ways
    UNION SELECT b, origin FROM reach JOIN both_ways ON a = node WHERE origin < b)
  SELECT node, min(origin) AS component FROM reach GROUP BY node)
