WITH ${dump}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (line_kind = 'statement') AS n_statements,
       count(*) FILTER (line_kind = 'skipped') AS n_skipped,
       count(*) FILTER (line_kind = 'malformed') AS n_malformed,
       count(DISTINCT [${triple}]) FILTER (line_kind = 'statement') AS n_distinct,
       min(line_id) FILTER (line_kind = 'malformed') AS first_bad_line_id
FROM parsed GROUP BY file_name
