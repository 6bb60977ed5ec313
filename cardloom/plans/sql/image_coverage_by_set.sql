WITH slots AS (
    SELECT coalesce(set_code, 'unknown_set') AS code, card_id, path, size_bytes,
           row_number() OVER (PARTITION BY code, path) AS copy_no
    FROM {{image_download_plan}}
    JOIN card_records USING (card_id)
    LEFT JOIN image_files USING (path)
)
SELECT code AS set_code, count(DISTINCT card_id) AS n_cards, count(*) AS n_slots,
       n_slots - count(path) AS n_no_url, count(size_bytes) AS n_stored,
       count(path) - n_stored AS n_pending,
       coalesce(sum(size_bytes) FILTER (copy_no = 1), 0)::BIGINT AS stored_bytes,
       n_stored / n_slots AS stored_share
FROM slots
GROUP BY code
