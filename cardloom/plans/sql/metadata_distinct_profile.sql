WITH content AS (SELECT * EXCLUDE (row_id) FROM {{metadata_with_nulls}})
SELECT column_name, n_values, n_distinct, n_distinct = n_values AND n_values > 0 AS is_unique
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM content)
      ON COLUMNS(*) INTO NAME column_name VALUE n_values)
JOIN (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM content)
      ON COLUMNS(*) INTO NAME column_name VALUE n_distinct) USING (column_name)
