WITH observed AS (
    SELECT column_name, x, rarity_numeric, count(*) AS n
    FROM {{feature_cells}} JOIN card_features USING (row_id)
    WHERE regexp_matches(column_name, '^(color|type|supertype)_') AND rarity_numeric IS NOT NULL
    GROUP BY ALL
), crossed AS (
    SELECT column_name, x, rarity_numeric, coalesce(n, 0) AS seen,
           n_value * n_class / sum(n) OVER (PARTITION BY column_name) AS expected
    FROM (SELECT column_name, x, sum(n) AS n_value FROM observed GROUP BY ALL)
    JOIN (SELECT column_name, rarity_numeric, sum(n) AS n_class FROM observed GROUP BY ALL)
        USING (column_name)
    LEFT JOIN observed USING (column_name, x, rarity_numeric)
)
SELECT column_name, sum(seen)::BIGINT AS n_rows,
       sum((seen - expected) ^ 2 / expected) AS chi_square,
       ((count(DISTINCT x) - 1) * (count(DISTINCT rarity_numeric) - 1))::INT AS degrees_of_freedom,
       if(degrees_of_freedom > 0, sqrt(chi_square / n_rows), NULL) AS cramers_v
FROM crossed
GROUP BY column_name
