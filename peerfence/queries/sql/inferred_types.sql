WITH ${stored_evidence}, ${completed_tokens} SELECT * FROM completed_tokens WHERE n_steps > 0
