WITH report AS {{feature_profile_report}}
SELECT column_name, 'missing' AS alert, n_missing / n_rows AS measure
FROM report WHERE measure > 0.01
UNION ALL
SELECT column_name, 'zeros', n_zeros / n_rows AS measure
FROM report WHERE kind = 'numeric' AND measure > 0.01
UNION ALL
SELECT column_name, 'constant', 1
FROM report WHERE n_distinct = 1
UNION ALL
SELECT column_name, 'imbalance', (n_rows - n_missing - top_count) / n_rows AS measure
FROM report WHERE kind = 'indicator' AND n_distinct = 2 AND measure < 0.05
UNION ALL
SELECT column_a, 'high_correlation', max(abs(correlation)) AS measure
FROM {{correlation_matrix}} WHERE column_a <> column_b GROUP BY column_a HAVING measure >= 0.75
