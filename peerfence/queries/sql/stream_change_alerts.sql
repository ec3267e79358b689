WITH ${alerts} SELECT * EXCLUDE (triple) FROM alerts
