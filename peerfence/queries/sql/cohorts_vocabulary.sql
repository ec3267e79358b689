WITH ${stored_evidence}, ${by_vocabulary} SELECT * FROM cohorts
