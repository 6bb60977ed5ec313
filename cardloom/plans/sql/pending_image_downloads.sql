WITH pending AS (
    SELECT path, count(*) AS n_slots,
           first(card_id ORDER BY card_id, face_no) AS card_id,
           first(url ORDER BY card_id, face_no) AS url
    FROM {{image_download_plan}} ANTI JOIN image_files USING (path)
    WHERE path IS NOT NULL
    GROUP BY path
)
SELECT path, n_slots, card_id, url, count(DISTINCT fetch_id) AS n_attempts,
       first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
FROM pending LEFT JOIN image_fetches USING (url)
GROUP BY ALL
