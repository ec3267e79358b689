WITH graph AS (FROM triples), ${statements}, ${facts},
tokens AS (WITH ${tokens}, ${completed_tokens} SELECT subject, token FROM completed_tokens),
${profiles}, ${exact}
SELECT * EXCLUDE (q1, q3, iqr, side) FROM outliers
