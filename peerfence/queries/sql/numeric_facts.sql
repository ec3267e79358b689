WITH ${stored_evidence} SELECT * FROM facts
