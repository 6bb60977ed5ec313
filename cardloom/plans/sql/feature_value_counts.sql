SELECT column_name, x::INT AS column_value, count(*) AS n_rows
FROM {{feature_cells}}
WHERE x IS NOT NULL
  AND column_name IN ('num_colors', 'num_types', 'num_supertypes', 'rarity_numeric')
GROUP BY ALL
