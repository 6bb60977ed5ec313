SELECT min(row_id) AS row_id, count(*) AS n_copies, list_count(content) = 13 AS is_complete
FROM (
    SELECT row_id, [UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)] AS content
    FROM {{metadata_with_nulls}}
)
GROUP BY content
