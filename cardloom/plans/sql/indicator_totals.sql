SELECT regexp_extract(column_name, '^(color_identity|color|type|supertype)_', 1) AS family,
       column_name[len(family) + 2:] AS trait, n_ones AS n_cards,
       row_number() OVER (PARTITION BY family ORDER BY n_ones DESC, trait)::INT AS sort_no
FROM {{indicator_imbalance}}
