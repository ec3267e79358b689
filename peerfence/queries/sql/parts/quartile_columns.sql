-- the sorted list x of n values -> q1, q3, iqr, lower, upper
IF(n < 3, x[1],
   x[(n + 1) // 4] + (n + 1) % 4 / 4 * (x[(n + 1) // 4 + 1] - x[(n + 1) // 4])) AS q1,
IF(n <= 3, x[n],
   x[3 * (n + 1) // 4] + 3 * (n + 1) % 4 / 4 * (x[3 * (n + 1) // 4 + 1] - x[3 * (n + 1) // 4])) AS q3,
q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower, q3 + 1.5 * iqr AS upper
