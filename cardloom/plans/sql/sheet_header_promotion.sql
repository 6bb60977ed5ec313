WITH numbered AS (
    SELECT *, row_number() OVER sheet - 1 AS row_no, first_value(cells) OVER sheet AS column_names
    FROM sheet_rows
    WINDOW sheet AS (PARTITION BY sheet_id ORDER BY row_id)
)
SELECT sheet_id, row_id, row_no, column_names,
       [nullif(cells[i], '') FOR i IN generate_series(1, len(column_names))] AS cell_values,
       greatest(len(cells) - len(column_names), 0)::INT AS n_extra_cells
FROM numbered
WHERE row_no > 0
