SELECT column_a, column_b, correlation
FROM {{correlation_matrix}}
WHERE column_a < column_b AND abs(correlation) >= 0.75
