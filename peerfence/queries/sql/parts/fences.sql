-- grouped (group_id, property, value) -> quartiles, fences
sorted_groups AS (
  SELECT group_id, property, count(*) AS n, list(value ORDER BY value) AS x FROM grouped GROUP BY ALL),
quartiles AS (SELECT group_id, property, n, ${quartile_columns} FROM sorted_groups),
fences AS (FROM quartiles WHERE n > (SELECT size_limit FROM options))
