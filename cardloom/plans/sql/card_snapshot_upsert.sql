WITH winners AS {{newest_deliveries}}
SELECT card_id, name, set_code, type_line, rarity, cmc, feed_id,
       if(card_id IN (SELECT card_id FROM card_records), 'replaced', 'inserted') AS action
FROM winners
UNION ALL
SELECT card_id, name, set_code, type_line, rarity, if(isfinite(cmc), cmc, NULL), NULL, 'kept'
FROM card_records ANTI JOIN winners USING (card_id)
