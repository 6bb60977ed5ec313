WITH header_cells AS (
    SELECT sheet_id, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS column_name
    FROM sheet_rows
    WHERE row_id IN (SELECT min(row_id) FROM sheet_rows GROUP BY sheet_id)
)
SELECT sheet_id, column_no, column_name,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
            WHEN n_integer > 0 THEN 'bigint' ELSE 'empty' END AS inferred_type
FROM header_cells LEFT JOIN {{typed_sheet_cells}} USING (sheet_id, column_no)
GROUP BY sheet_id, column_no, column_name
