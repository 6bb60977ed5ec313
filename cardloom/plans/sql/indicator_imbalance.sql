SELECT column_name, n_ones, 100 * n_ones / nullif(n_rows, 0) AS ones_pct, ones_pct < 5 AS is_rare,
       row_number() OVER (ORDER BY n_ones, column_name)::INT AS sort_no
FROM (
    SELECT count(*) AS n_rows, count(nullif(COLUMNS('^(color|type|supertype)_') = 1, false))
    FROM card_features
)
UNPIVOT (n_ones FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
