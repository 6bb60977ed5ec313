SELECT card_id, image_paths, cmc, collector_number, num_colors, colors, year, num_types,
       text_length, color_identity, rarity,
       coalesce(array_to_string(supertypes, ','), '') AS supertypes,
       coalesce(array_to_string(types, ','), '') AS types,
       coalesce(array_to_string(subtypes, ','), '') AS subtypes
FROM {{record_scalar_features}}
JOIN {{stored_card_images}} USING (card_id)
JOIN {{type_line_parse}} USING (card_id)
WHERE year IS NOT NULL AND card_id IN (
    SELECT card_id FROM card_records WHERE lang = 'en' AND layout IS DISTINCT FROM 'art_series'
)
