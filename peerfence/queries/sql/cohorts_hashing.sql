WITH ${stored_evidence}, ${hashing} SELECT * FROM cohorts
