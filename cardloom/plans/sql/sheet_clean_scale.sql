WITH typed AS (
    SELECT sheet_id, row_id, column_no, column_name, cell,
           CASE WHEN inferred_type = 'string' THEN cell END AS text_value,
           CASE WHEN inferred_type <> 'string' THEN cell::DOUBLE END AS x
    FROM {{typed_sheet_cells}} JOIN {{sheet_type_inference}} USING (sheet_id, column_no)
), complete AS (
    SELECT sheet_id, row_id, list((text_value, x) ORDER BY column_no) AS content
    FROM typed
    GROUP BY sheet_id, row_id
    HAVING count(cell) = count(*)
)
SELECT sheet_id, row_id, column_no, column_name, text_value,
       (x - min(x) OVER own) / coalesce(nullif(max(x) OVER own - min(x) OVER own, 0), 1)
           AS scaled_value
FROM typed
WHERE row_id IN (SELECT min(row_id) FROM complete GROUP BY sheet_id, content)
WINDOW own AS (PARTITION BY sheet_id, column_no)
