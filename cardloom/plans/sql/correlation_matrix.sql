WITH cells AS {{feature_cells}}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b USING (row_id)
GROUP BY ALL
