SELECT lang, layout, count(*) AS n_records,
       lang IS NOT DISTINCT FROM 'en' AND layout IS DISTINCT FROM 'art_series' AS eligible
FROM card_records
GROUP BY lang, layout
