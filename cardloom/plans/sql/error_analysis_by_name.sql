SELECT name, count(*) AS n_predictions, count(DISTINCT card_id) AS n_cards,
       count(*) FILTER (y_pred > y_true) AS n_too_high,
       count(*) FILTER (y_pred < y_true) AS n_too_low,
       avg((y_true = y_pred)::INT) AS accuracy, avg(abs(y_true - y_pred)) AS mae
FROM {{scored_predictions}} JOIN card_records USING (card_id)
WHERE name IS NOT NULL
GROUP BY name
