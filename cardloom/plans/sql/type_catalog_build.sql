WITH lists AS (
    SELECT CASE endpoint WHEN 'supertypes' THEN 'supertype' WHEN 'types' THEN 'type'
                         ELSE 'subtype' END AS kind,
           unnest(CASE WHEN endpoint IN ('supertypes', 'types') THEN ['']
                       WHEN endpoint = 'spell-types' THEN ['Instant', 'Sorcery']
                       ELSE [upper(endpoint[1]) || lower(replace(endpoint[2:], '-types', ''))]
                  END) AS category,
           [entry FOR entry IN entries IF entry IS NOT NULL] AS kept
    FROM catalog_responses
    WHERE status = 200
)
SELECT kind, category, generate_subscripts(kept, 1)::INT AS entry_no, unnest(kept) AS entry
FROM lists
