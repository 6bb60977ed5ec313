SELECT run_id, count(y_true - y_pred) AS n_scored, count(*) - n_scored AS n_incomplete,
       avg((y_true = y_pred)::INT) AS accuracy, avg(abs(y_true - y_pred)) AS mae
FROM (SELECT DISTINCT * FROM prediction_log)
GROUP BY run_id
