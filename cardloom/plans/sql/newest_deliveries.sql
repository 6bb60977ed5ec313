SELECT * FROM {{delivered_fields}}
WHERE status = 'ok' AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC, feed_id DESC) = 1
