WITH wanted AS (
    SELECT * FROM card_records
    WHERE lang = 'en' AND layout IS DISTINCT FROM 'art_series' AND name IS NOT NULL
), maps AS (
    SELECT card_id, 0 AS face_no, NULL AS face_name, image_uris AS uris
    FROM wanted
    WHERE image_uris IS NOT NULL OR card_faces IS NULL
    UNION ALL
    SELECT card_id, face_no, coalesce(face.name, 'face' || face_no), face.image_uris
    FROM (
        SELECT card_id, generate_subscripts(card_faces, 1) AS face_no, unnest(card_faces) AS face
        FROM wanted
        WHERE image_uris IS NULL
    )
), sized AS (
    SELECT *, CASE WHEN uris['small'] <> '' THEN 'small'
                   WHEN uris['normal'] <> '' THEN 'normal'
                   WHEN uris['large'] <> '' THEN 'large' END AS image_size,
           uris[image_size] AS url
    FROM maps
)
SELECT card_id, face_no::INT AS face_no, image_size, url,
       concat(
           'cards/',
           nullif(rtrim(regexp_replace(name, '[^\p{L}\p{N} _-]', '', 'g'), ' '), '') || '/',
           coalesce(set_code, 'unknown_set'), '_', coalesce(collector_number, 'unknown_number'),
           '_' || rtrim(regexp_replace(face_name, '[^\p{L}\p{N} _-]', '', 'g'), ' ')
       ) || regexp_extract(url, '(\.[^./?]*)[^./]*$', 1) AS path
FROM sized JOIN wanted USING (card_id)
