WITH cells AS (
    SELECT row_id, column_name, rarity_numeric, x,
           quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.75) OVER own AS q3
    FROM {{feature_cells}} JOIN card_features USING (row_id)
    WHERE column_name IN ('cmc', 'text_length') AND rarity_numeric IS NOT NULL
    WINDOW own AS (PARTITION BY column_name, rarity_numeric)
)
SELECT row_id, column_name, rarity_numeric, x AS column_value,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM cells
WHERE x < lower_fence OR x > upper_fence
