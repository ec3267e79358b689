WITH ${detection}
SELECT size_limit, k_tenths, count(DISTINCT [group_id, property]) FILTER (n > 0) AS n_groups,
       count(value) AS n_tested,
       count(*) FILTER (value < q1 - k_tenths / 10 * iqr) AS n_low,
       count(*) FILTER (value > q3 + k_tenths / 10 * iqr) AS n_high
FROM (FROM unnest([5, 10, 30, 100]) limits(size_limit), unnest([15, 20, 30]) ks(k_tenths))
LEFT JOIN (FROM grouped JOIN quartiles USING (group_id, property)) ON n > size_limit
GROUP BY size_limit, k_tenths
