WITH ${detection}
SELECT subject, property, lexical, side, count(*) OVER (PARTITION BY property, side) AS n_stratum,
       n_stratum / least(n_stratum, 10) AS weight
FROM outliers
QUALIFY row_number() OVER (PARTITION BY property, side ORDER BY sha256(${report_line}), subject, lexical) <= 10
