WITH firsts AS (
    SELECT * FROM {{type_line_terms}}
    QUALIFY part_no = min(part_no) OVER (PARTITION BY card_id, kind, term)
)
SELECT card_id,
       coalesce(list(term ORDER BY part_no, word_no) FILTER (kind = 'supertype'), []) AS supertypes,
       coalesce(list(term ORDER BY part_no, word_no) FILTER (kind = 'type'), []) AS types,
       coalesce(list(term ORDER BY part_no, word_no) FILTER (kind = 'subtype'), []) AS subtypes
FROM card_records LEFT JOIN firsts USING (card_id)
GROUP BY card_id
