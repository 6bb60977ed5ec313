WITH scored AS {{scored_predictions}},
classes AS (
    SELECT run_id, code, count(*) FILTER (y_true = code) AS support,
           coalesce(avg((y_true = code)::INT) FILTER (y_pred = code), 0) AS p,
           coalesce(avg((y_pred = code)::INT) FILTER (y_true = code), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT DISTINCT run_id, unnest([y_true, y_pred]) AS code FROM scored)
    JOIN scored USING (run_id)
    GROUP BY run_id, code
)
SELECT run_id, code::VARCHAR AS report_line, p AS precision_score, r AS recall_score,
       f AS f1_score, support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, avg((y_true = y_pred)::INT), count(*)
FROM scored GROUP BY run_id
