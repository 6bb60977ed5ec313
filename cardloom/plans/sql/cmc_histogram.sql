WITH costs AS (
    SELECT 'from_minimum' AS binning, cmc AS x, 0 AS margin FROM card_features WHERE isfinite(cmc)
    UNION ALL
    SELECT 'centered', trunc(cmc), 0.5 FROM card_features WHERE isfinite(cmc)
), bins AS (
    SELECT binning, min(x - margin) AS first_edge,
           unnest(generate_series(0, ceil(max(x) - min(x))::INT))::INT AS bin_no
    FROM costs
    GROUP BY binning
)
SELECT bins.binning, bin_no, first_edge + bin_no AS lower_edge,
       first_edge + (bin_no + 1) AS upper_edge, count(x) AS n_rows
FROM bins LEFT JOIN costs
    ON costs.binning = bins.binning AND x >= first_edge + bin_no AND x < first_edge + (bin_no + 1)
GROUP BY ALL
