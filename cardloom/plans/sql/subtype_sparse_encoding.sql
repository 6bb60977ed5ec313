WITH numbered AS (
    SELECT row_id, (dense_rank() OVER (ORDER BY subtype) - 1)::INT AS subtype_no
    FROM (
        SELECT DISTINCT row_id, unnest(string_split(nullif(subtypes, ''), ',')) AS subtype
        FROM card_metadata
    )
)
SELECT row_id,
       coalesce(list(subtype_no ORDER BY subtype_no) FILTER (subtype_no IS NOT NULL), [])
           AS indices,
       (SELECT count(DISTINCT subtype_no) FROM numbered)::INT AS vocabulary_size
FROM card_metadata LEFT JOIN numbered USING (row_id)
GROUP BY row_id
