SELECT year, rarity_numeric, count(*) AS n_cards,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share,
       avg(cmc) FILTER (isfinite(cmc)) AS mean_cmc, avg(num_colors) AS mean_num_colors,
       median(text_length::DOUBLE) AS median_text_length
FROM card_features
WHERE rarity_numeric IS NOT NULL
GROUP BY year, rarity_numeric
