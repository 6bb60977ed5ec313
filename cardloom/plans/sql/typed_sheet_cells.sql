-- Every data cell under a header cell, with the narrowest type that holds it.
SELECT *,
       CASE WHEN cell IS NULL THEN 'missing'
            WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN 'decimal'
            ELSE 'text' END AS kind
FROM (
    SELECT sheet_id, row_id, generate_subscripts(cell_values, 1)::INT AS column_no,
           unnest(cell_values) AS cell
    FROM {{sheet_header_promotion}}
)
