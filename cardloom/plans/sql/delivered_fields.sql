-- Each delivery once, with the fields of its payload that have the right JSON type.
WITH documents AS (
    SELECT DISTINCT feed_id, card_id, updated_at,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
               AS doc
    FROM card_feed
)
SELECT feed_id, card_id, updated_at,
       if(doc IS NULL, 'quarantined', 'ok') AS status,
       if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
       if(json_type(doc, '$.lang') = 'VARCHAR', doc ->> '$.lang', NULL) AS lang,
       if(json_type(doc, '$.set') = 'VARCHAR', doc ->> '$.set', NULL) AS set_code,
       if(json_type(doc, '$.type_line') = 'VARCHAR', doc ->> '$.type_line', NULL) AS type_line,
       if(json_type(doc, '$.oracle_text') = 'VARCHAR', doc ->> '$.oracle_text', NULL)
           AS oracle_text,
       if(json_type(doc, '$.rarity') = 'VARCHAR', doc ->> '$.rarity', NULL) AS rarity,
       if(json_type(doc, '$.cmc') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), doc ->> '$.cmc', NULL)::DOUBLE
           AS cmc,
       if(json_type(doc, '$.colors') = 'ARRAY'
              AND list_has_all(['VARCHAR'], json_type(doc, '$.colors[*]')),
          doc ->> '$.colors[*]', NULL) AS colors,
       if(json_type(doc, '$.card_faces') = 'ARRAY',
          json_array_length(doc, '$.card_faces'), NULL)::INT AS n_faces,
       if(json_type(doc, '$.image_uris.normal') = 'VARCHAR', doc ->> '$.image_uris.normal', NULL)
           AS normal_url
FROM documents
