WITH cells AS (
    SELECT * FROM {{feature_cells}}
    WHERE NOT regexp_matches(column_name, '^(color|type|supertype)_')
    QUALIFY count(x) OVER (PARTITION BY row_id) = 7
), ranks AS (
    SELECT row_id, column_name,
           rank() OVER (PARTITION BY column_name ORDER BY x)
               + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS place
    FROM cells
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_rows,
       nullif(corr(a.place, b.place), 'NaN') AS correlation
FROM ranks a JOIN ranks b USING (row_id)
GROUP BY ALL
