WITH matches AS (
    SELECT manifest_id, entry_no, nullif(entry.download_uri, '') AS download_uri
    FROM (
        SELECT manifest_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM bulk_manifests
    )
    WHERE entry.type = 'default_cards'
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY manifest_id)
)
SELECT manifest_id,
       entry_no::INT AS entry_no,
       CASE WHEN entry_no IS NULL THEN 'no_entry'
            WHEN download_uri IS NULL THEN 'no_uri'
            ELSE 'ok' END AS outcome,
       download_uri
FROM bulk_manifests LEFT JOIN matches USING (manifest_id)
