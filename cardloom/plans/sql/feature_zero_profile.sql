SELECT column_name, n_zeros, 100 * n_zeros / nullif(n_rows, 0) AS zero_pct
FROM (
    SELECT count(*) AS n_rows, count(nullif(COLUMNS(*) = 0, false))
    FROM (
        SELECT cmc, num_colors, year, num_types, text_length, num_supertypes, rarity_numeric
        FROM card_features
    )
)
UNPIVOT (n_zeros FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
