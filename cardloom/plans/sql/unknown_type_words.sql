SELECT kind AS section, term AS word, count(*) AS n_occurrences, count(DISTINCT card_id) AS n_cards
FROM {{type_line_terms}}
WHERE kind IN ('head', 'tail')
GROUP BY ALL
