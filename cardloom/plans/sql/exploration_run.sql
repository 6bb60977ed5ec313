WITH cells AS (
    SELECT * FROM (
        SELECT trunc(cmc) AS cmc, num_colors, text_length, year, num_types, num_supertypes,
               rarity_numeric
        FROM {{cleaned_metadata}}
        WHERE image_path IN (SELECT path FROM image_files)
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT unnest(['cmc', 'num_colors', 'text_length', 'year', 'num_types', 'num_supertypes',
                   'rarity_numeric']) AS column_name
)
SELECT column_name, count(cells.column_name) AS n_rows, n_rows - count(x) AS n_missing,
       count(DISTINCT x) AS n_distinct, count(*) FILTER (x = 0) AS n_zeros, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, median(x) AS median, max(x) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
