-- Every numeric cell of the feature table; x is null unless the value is finite.
SELECT row_id, column_name, if(isfinite(x), x, NULL) AS x
FROM (SELECT * EXCLUDE (collector_number, subtypes, image_path) FROM card_features)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
