WITH ranged AS (
    SELECT row_id, year < 2020 AS is_fit_row, column_name || '_scaled' AS name, x,
           min(x) FILTER (year < 2020) OVER own AS low, max(x) FILTER (year < 2020) OVER own AS high
    FROM {{feature_cells}} JOIN card_features USING (row_id)
    WINDOW own AS (PARTITION BY column_name)
)
PIVOT ranged
ON name IN ('cmc_scaled', 'num_colors_scaled', 'year_scaled', 'num_types_scaled',
            'text_length_scaled', 'num_supertypes_scaled')
USING max((x - low) / if(low = high, 1, high - low))
GROUP BY row_id, is_fit_row
