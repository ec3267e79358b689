WITH ${detection} SELECT * FROM outliers
