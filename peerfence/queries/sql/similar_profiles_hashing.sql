WITH ${stored_evidence}, ${hashing} SELECT * FROM pairs
