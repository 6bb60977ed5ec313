WITH held AS (
    SELECT *, {'source_no': source_no, 'list_value': list_value} AS entry,
           coalesce(bool_or(year < 2020) OVER (PARTITION BY source_no, list_value), false) AS known
    FROM {{metadata_list_values}}
), newer AS (
    SELECT row_id, list(entry) AS entries,
           (SELECT coalesce(list(DISTINCT entry ORDER BY entry), []) FROM held WHERE known)
               AS vocabulary,
           coalesce(list_sort(list(DISTINCT prefix || list_value) FILTER (NOT known)), []) AS unseen
    FROM card_metadata m LEFT JOIN held USING (row_id)
    WHERE m.year IS NULL OR m.year >= 2020
    GROUP BY row_id
)
SELECT row_id, [list_contains(entries, v)::INT FOR v IN vocabulary] AS flags, unseen FROM newer
