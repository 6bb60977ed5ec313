-- The expected paths that are in the listing, for each card that has any.
SELECT card_id, string_agg(path, ';' ORDER BY path_no) AS image_paths
FROM (
    SELECT card_id, generate_subscripts(paths, 1) AS path_no, unnest(paths) AS path
    FROM {{image_path_build}}
)
WHERE path IN (SELECT path FROM image_files)
GROUP BY card_id
