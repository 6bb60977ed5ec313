WITH numbers AS (
    SELECT *, count(x) OVER (PARTITION BY column_name, x) AS n_equal FROM {{feature_cells}}
), texts AS (
    SELECT column_name, nullif(cell, '') AS x,
           count(x) OVER (PARTITION BY column_name, x) AS n_equal
    FROM (SELECT collector_number, subtypes, image_path FROM card_features)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       if(regexp_matches(column_name, '^(color|type|supertype)_'), 'indicator', 'numeric') AS kind,
       count(*) AS n_rows, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
       max(n_equal) AS top_count, count(*) FILTER (x = 0) AS n_zeros, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM numbers
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(DISTINCT x) AS n_distinct, max(n_equal) AS top_count, max(length(x))::INT AS max_length
FROM texts
GROUP BY column_name
