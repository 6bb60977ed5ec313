WITH counts AS (
    SELECT model_name, y_true, y_pred, count(*) AS n
    FROM {{scored_predictions}} JOIN monitor_runs USING (run_id)
    GROUP BY ALL
), classes AS (
    SELECT DISTINCT model_name, unnest([y_true, y_pred]) AS code FROM counts
)
SELECT model_name, y_true, y_pred, coalesce(n, 0) AS n_predictions,
       coalesce(n / sum(n) OVER (PARTITION BY model_name, y_true), 0) AS true_class_share
FROM classes AS truths (model_name, y_true)
JOIN classes AS guesses (model_name, y_pred) USING (model_name)
LEFT JOIN counts USING (model_name, y_true, y_pred)
