WITH ${dump_evidence}, ${exact}
SELECT subject, property, lexical, cohort_id, lower, upper, ${report_line} AS report_line FROM outliers
