WITH ${detection}, ${labels}
SELECT property, count(*) AS n_labelled, count(*) FILTER (label = 'wrong') AS n_wrong,
       count(side) AS n_flagged, count(side) FILTER (label = 'wrong') AS n_caught,
       n_caught / nullif(n_flagged, 0) AS flag_precision, n_caught / nullif(n_wrong, 0) AS flag_recall
FROM labelled GROUP BY property
