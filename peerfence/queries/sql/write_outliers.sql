WITH ${detection} SELECT ${report_line} AS report_line FROM outliers
