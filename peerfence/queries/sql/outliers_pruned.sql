WITH graph AS (FROM triples), ${statements}, ${facts},
tokens AS (WITH ${tokens} FROM tokens WHERE token NOT IN ${supertypes}),
${profiles}, ${exact}
SELECT * EXCLUDE (q1, q3, iqr, side) FROM outliers
