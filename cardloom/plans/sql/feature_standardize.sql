WITH scaled AS (
    SELECT row_id, column_name || '_z' AS name,
           (x - avg(x) OVER own) / if(min(x) OVER own = max(x) OVER own, 1, stddev_pop(x) OVER own)
               AS z
    FROM {{feature_cells}}
    WINDOW own AS (PARTITION BY column_name)
)
PIVOT scaled
ON name IN ('cmc_z', 'num_colors_z', 'year_z', 'num_types_z', 'text_length_z', 'num_supertypes_z')
USING max(z)
