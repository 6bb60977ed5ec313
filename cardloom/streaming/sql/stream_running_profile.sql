WITH cells AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS x
    FROM (SELECT cmc, num_colors, year, num_types, text_length FROM card_metadata)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(*) FILTER (x = 0) AS n_zeros, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, max(x) AS max_value
FROM cells
GROUP BY column_name
