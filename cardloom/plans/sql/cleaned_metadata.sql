-- The rows of the feature table, before they are split.
WITH lists AS (
    SELECT * REPLACE (
               coalesce(string_split(nullif(colors, ''), ','), []) AS colors,
               coalesce(string_split(nullif(color_identity, ''), ','), []) AS color_identity,
               coalesce(string_split(nullif(types, ''), ','), []) AS types,
               coalesce(string_split(nullif(supertypes, ''), ','), []) AS supertypes
           )
    FROM card_metadata
    WHERE isfinite(cmc) AND cmc <= 20 AND year IS NOT NULL AND rarity <> ''
)
SELECT row_id, cmc, collector_number, len(colors)::INT AS num_colors, year,
       len(types)::INT AS num_types, text_length, subtypes,
       split_part(image_paths, ';', 1) AS image_path, len(supertypes)::INT AS num_supertypes,
       list_sort(list_distinct(
           ['color_' || v FOR v IN colors] || ['color_identity_' || v FOR v IN color_identity]
           || ['type_' || v FOR v IN types] || ['supertype_' || v FOR v IN supertypes]
       )) AS indicators,
       list_position(['common', 'uncommon', 'rare', 'mythic', 'special', 'bonus'], rarity) - 1
           AS rarity_numeric
FROM lists
WHERE image_path <> ''
