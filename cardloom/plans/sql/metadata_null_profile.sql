SELECT column_name, n_rows, n_rows - n_values AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct
FROM (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id))) FROM {{metadata_with_nulls}})
UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
