WITH slots AS (
    SELECT image_size,
           coalesce(path IN (SELECT path FROM image_files), false) AS skipped,
           coalesce(url IN (SELECT url FROM image_fetches WHERE status = 200), false) AS answered
    FROM {{image_download_plan}}
)
SELECT (SELECT count(*) FROM card_records
        WHERE lang = 'en' AND layout IS DISTINCT FROM 'art_series') AS n_cards,
       count(*) FILTER (skipped OR answered) AS n_succeeded,
       count(*) FILTER (skipped) AS n_skipped,
       count(*) FILTER (NOT skipped AND NOT answered) AS n_failed,
       count(*) FILTER ((skipped OR answered) AND image_size = 'small') AS n_small,
       count(*) FILTER ((skipped OR answered) AND image_size = 'normal') AS n_normal,
       count(*) FILTER ((skipped OR answered) AND image_size = 'large') AS n_large
FROM slots
