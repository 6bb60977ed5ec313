SELECT * FROM (
    SELECT row_id,
           [UNPACK(COLUMNS(
               * EXCLUDE (row_id, image_path, collector_number, subtypes, rarity_numeric)
           )::DOUBLE)] AS features,
           rarity_numeric AS label
    FROM card_features
)
WHERE label IS NOT NULL AND len([x FOR x IN features IF isfinite(x)]) = len(features)
