SELECT card_id, face_no, path AS download_path,
       path IN (SELECT path FROM image_files) AS is_stored,
       image_paths IS NOT NULL AS card_is_found
FROM {{image_download_plan}}
JOIN {{image_path_build}} USING (card_id)
LEFT JOIN {{stored_card_images}} USING (card_id)
WHERE path IS NOT NULL AND NOT list_contains(paths, path)
