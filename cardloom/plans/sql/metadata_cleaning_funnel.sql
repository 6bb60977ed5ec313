WITH fates AS (
    SELECT split_part(image_paths, ';', 1) AS first_path,
           CASE WHEN NOT coalesce(isfinite(cmc) AND cmc <= 20, false) THEN 1
                WHEN coalesce(first_path, '') = '' THEN 2
                WHEN first_path NOT IN (SELECT path FROM image_files) THEN 3
                WHEN year IS NULL OR coalesce(rarity, '') = '' THEN 4
                ELSE 5 END AS dropped_at
    FROM card_metadata
)
SELECT step_no, step_name,
       (SELECT count(*) FROM fates WHERE dropped_at >= step_no) AS n_in,
       (SELECT count(*) FROM fates WHERE dropped_at = step_no) AS n_dropped,
       (SELECT count(*) FROM fates WHERE dropped_at > step_no) AS n_out
FROM (VALUES (1, 'cmc_range'), (2, 'blank_path'), (3, 'image_not_stored'), (4, 'missing_key_value'))
    AS steps (step_no, step_name)
