SELECT source_column, list_value,
       (row_number() OVER (PARTITION BY source_column ORDER BY list_value) - 1)::INT AS value_index,
       prefix || list_value AS feature_name, count(*) AS n_rows
FROM {{metadata_list_values}}
GROUP BY source_column, prefix, list_value
