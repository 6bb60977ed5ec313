WITH RECURSIVE links AS MATERIALIZED (
    SELECT column_a, column_b
    FROM {{correlation_matrix}}
    WHERE 'rarity_numeric' NOT IN (column_a, column_b)
      AND (column_a = column_b OR abs(correlation) >= 0.4)
), reached (feature, other) AS (
    SELECT * FROM links
    UNION
    SELECT feature, column_b FROM reached JOIN links ON column_a = other
)
SELECT feature, min(other) AS group_name, count(*)::INT AS group_size,
       (SELECT count(*) - 1 FROM links WHERE column_a = feature)::INT AS n_links
FROM reached
GROUP BY feature
