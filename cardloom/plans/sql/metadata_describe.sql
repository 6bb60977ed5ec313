WITH cells AS (
    SELECT * FROM (SELECT cmc, num_colors, year, num_types, text_length FROM card_metadata)
    UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(x)
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT unnest(['cmc', 'num_colors', 'year', 'num_types', 'text_length']) AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
