WITH ${stored_evidence} SELECT ${triple} FROM statements WHERE claims_number
