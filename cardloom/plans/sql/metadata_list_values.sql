-- Each row's distinct values in each of the four list columns.
SELECT DISTINCT row_id, year, source_no, source_column, prefix,
       unnest(string_split(nullif(cell, ''), ',')) AS list_value
FROM (
    SELECT row_id, year, unnest([1, 2, 3, 4]) AS source_no,
           unnest(['colors', 'color_identity', 'types', 'supertypes']) AS source_column,
           unnest(['color_', 'color_identity_', 'type_', 'supertype_']) AS prefix,
           unnest([colors, color_identity, types, supertypes]) AS cell
    FROM card_metadata
)
