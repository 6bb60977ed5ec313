WITH kept AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
    FROM {{metadata_with_nulls}}
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(cmc)
    GROUP BY ALL
), scaled AS (
    SELECT row_id, name,
           (x - min(x) OVER own) / coalesce(nullif(max(x) OVER own - min(x) OVER own, 0), 1) AS y
    FROM kept UNPIVOT (x FOR name IN (cmc, num_colors, year, num_types, text_length))
    WINDOW own AS (PARTITION BY name)
), scaled_rows AS (
    PIVOT scaled ON name IN ('cmc', 'num_colors', 'year', 'num_types', 'text_length') USING max(y)
)
SELECT kept.* REPLACE (s.cmc AS cmc, s.num_colors AS num_colors, s.year AS year,
                       s.num_types AS num_types, s.text_length AS text_length)
FROM kept JOIN scaled_rows s USING (row_id)
