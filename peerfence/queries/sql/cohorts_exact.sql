WITH ${detection} SELECT * FROM cohorts
