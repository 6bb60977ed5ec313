SELECT card_id, feed_id, name, set_code, type_line, rarity, cmc FROM {{newest_deliveries}}
