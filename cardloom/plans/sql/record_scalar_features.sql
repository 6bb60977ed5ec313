SELECT card_id,
       CASE WHEN cmc IS NULL OR isnan(cmc) THEN 0 ELSE cmc END AS cmc,
       coalesce(collector_number, '0') AS collector_number,
       coalesce(rarity, '') AS rarity,
       coalesce(list_aggregate(colors, 'string_agg', ','), '') AS colors,
       coalesce(list_aggregate(color_identity, 'string_agg', ','), '') AS color_identity,
       coalesce(list_count(card_records.colors), 0)::INT AS num_colors,
       CASE WHEN released_at IS NULL THEN 2000
            ELSE nullif(regexp_extract(released_at, '^[0-9]{4}'), '')::INT END AS year,
       len(regexp_extract_all(coalesce(oracle_text, ''), '[^\t-\r\x{85}\p{Z}]+'))::INT
           AS text_length,
       len(string_split(
           regexp_replace(split_part(coalesce(type_line, ''), '—', 1),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
           ' '))::INT AS num_types
FROM card_records
