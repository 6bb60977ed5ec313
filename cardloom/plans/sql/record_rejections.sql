SELECT card_id, name,
       CASE WHEN lang IS DISTINCT FROM 'en' THEN 'language'
            WHEN layout = 'art_series' THEN 'art_series'
            WHEN name IS NULL THEN 'no_name'
            WHEN image_uris IS NULL AND card_faces IS NULL THEN 'no_images'
            WHEN image_paths IS NULL THEN 'no_stored_image'
            WHEN NOT regexp_matches(released_at, '^[0-9]{4}') THEN 'bad_date' END AS reason
FROM card_records LEFT JOIN {{stored_card_images}} USING (card_id)
WHERE reason IS NOT NULL
