SELECT * FROM (
    SELECT card_id,
           unnest(['name', 'type_line', 'oracle_text', 'rarity']) AS field_name,
           unnest([r.name, r.type_line, r.oracle_text, r.rarity]) AS old_value,
           unnest([w.name, w.type_line, w.oracle_text, w.rarity]) AS new_value
    FROM card_records r JOIN {{newest_deliveries}} w USING (card_id)
)
WHERE old_value IS DISTINCT FROM new_value
