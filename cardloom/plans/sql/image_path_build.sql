WITH maps AS (
    SELECT card_id, 0 AS face_no, NULL AS face_name, image_uris AS uris
    FROM card_records
    UNION ALL
    SELECT card_id, face_no, coalesce(face.name, 'face' || face_no), face.image_uris
    FROM (
        SELECT card_id, generate_subscripts(card_faces, 1) AS face_no, unnest(card_faces) AS face
        FROM card_records
        WHERE image_uris IS NULL
    )
), built AS (
    SELECT card_id, min(face_no) AS face_no,
           concat(
               'cards/',
               nullif(rtrim(regexp_replace(name, '[^\p{L}\p{N} _★-]', '', 'g'), ' '), '') || '/',
               coalesce(set_code, 'unknown_set'), '_', coalesce(collector_number, 'unknown_number'),
               '_' || rtrim(regexp_replace(face_name, '[^\p{L}\p{N} _★-]', '', 'g'), ' '),
               coalesce(regexp_extract(uris['normal'], '(\.[^./?]*)[^./]*$', 1), '.jpg')
           ) AS path
    FROM maps JOIN card_records USING (card_id)
    WHERE uris IS NOT NULL
    GROUP BY ALL
)
SELECT card_id, coalesce(list(path ORDER BY face_no) FILTER (path IS NOT NULL), []) AS paths
FROM card_records LEFT JOIN built USING (card_id)
WHERE name IS NOT NULL
GROUP BY card_id
