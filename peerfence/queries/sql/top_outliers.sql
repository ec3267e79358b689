WITH ${detection}
SELECT property,
       (row_number() OVER (PARTITION BY property ORDER BY severity DESC, subject, lexical))::INTEGER AS rank_no,
       subject, lexical, cohort_id, severity
FROM (SELECT *, greatest(lower - value, value - upper) / iqr AS severity FROM outliers WHERE iqr > 0)
QUALIFY rank_no <= 20
