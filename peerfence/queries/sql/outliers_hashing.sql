WITH ${stored_evidence}, ${hashing} SELECT * FROM outliers
