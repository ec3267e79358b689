WITH ${changes} SELECT * FROM merged
