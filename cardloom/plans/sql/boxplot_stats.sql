WITH cells AS (
    SELECT * FROM {{feature_cells}} WHERE column_name IN ('cmc', 'num_colors', 'text_length')
), boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells
    GROUP BY column_name
)
SELECT column_name, count(x) AS n_values, q1, median, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS n_low_outliers, count(*) FILTER (x > high) AS n_high_outliers
FROM cells JOIN boxes USING (column_name)
GROUP BY ALL
