WITH ${alerts}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, property, count(*) AS n_adds,
       count(lower) AS n_tested, count(*) FILTER (value < lower OR value > upper) AS n_alerts,
       n_alerts / nullif(n_tested, 0) AS alert_rate
FROM adds GROUP BY 1, 2
