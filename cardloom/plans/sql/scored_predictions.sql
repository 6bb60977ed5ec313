SELECT DISTINCT * FROM prediction_log WHERE y_true IS NOT NULL AND y_pred IS NOT NULL
