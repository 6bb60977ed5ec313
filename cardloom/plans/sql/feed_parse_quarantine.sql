SELECT * EXCLUDE (updated_at, oracle_text) FROM {{delivered_fields}}
