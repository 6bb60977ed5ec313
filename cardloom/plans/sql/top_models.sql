SELECT row_number() OVER (ORDER BY accuracy DESC, model_name)::INT AS model_rank, *
FROM (
    SELECT model_name, count(DISTINCT run_id) AS n_runs, count(*) AS n_predictions,
           count(*) FILTER (y_true = y_pred) / count(*) AS accuracy
    FROM {{scored_predictions}} JOIN monitor_runs USING (run_id)
    WHERE model_name IS NOT NULL
    GROUP BY model_name
)
QUALIFY model_rank <= 3
