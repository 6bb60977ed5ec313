SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
       count(*) AS n_predictions, count(*) FILTER (y_true = y_pred) AS n_correct,
       n_correct / n_predictions AS accuracy, accuracy < 0.65 AS alert
FROM (SELECT DISTINCT * FROM prediction_log) JOIN monitor_runs USING (run_id)
WHERE model_name IS NOT NULL AND scored_at IS NOT NULL
GROUP BY model_name, score_date
