WITH results AS (
    SELECT run_id, count(prediction_id) AS n_predictions,
           if(n_predictions = 0, -999, count(*) FILTER (y_true = y_pred) / n_predictions)
               AS accuracy,
           coalesce(nullif(any_value(test_status), ''), 'FAILED') AS test_status
    FROM monitor_runs LEFT JOIN (SELECT DISTINCT * FROM prediction_log) USING (run_id)
    GROUP BY run_id
)
SELECT *, accuracy < 0.65 AS below_threshold, test_status = 'FAILED' AS tests_failed,
       below_threshold OR tests_failed AS alert
FROM results
