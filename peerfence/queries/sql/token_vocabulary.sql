WITH ${stored_evidence}, ${vocabulary} SELECT * FROM vocabulary
