SELECT count(*) AS n_rows, 44 AS n_columns,
       (SELECT coalesce(sum(n_missing), 0)::BIGINT FROM {{feature_profile_report}})
           AS n_missing_cells,
       count(*) - (
           SELECT count(*) FROM (
               SELECT DISTINCT nullif(COLUMNS(* EXCLUDE (row_id))::VARCHAR, '') FROM card_features
           )
       ) AS n_repeated_rows
FROM card_features
