WITH ${stored_evidence}, ${same_as}
SELECT node AS subject, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM components
