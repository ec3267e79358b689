graph AS (FROM triples), ${evidence}
