-- Every term of every type line, labelled with its kind, or with its section when it is unlisted.
WITH listed AS (
    SELECT entry,
           bool_or(kind = 'supertype') AS is_supertype,
           bool_or(kind = 'type') AS is_type,
           bool_or(kind = 'subtype') AS is_subtype
    FROM {{type_catalog_build}}
    GROUP BY entry
), parts AS (
    SELECT card_id, generate_subscripts(pieces, 1) AS part_no,
           regexp_extract_all(unnest(pieces), '[^\t-\r\x{85}\p{Z}]+') AS part_words
    FROM (
        SELECT card_id, string_split(regexp_replace(type_line, '[-–—]', ' — ', 'g'), '//') AS pieces
        FROM card_records
    )
), words AS (
    SELECT *, coalesce(word_no > dash_no, false) AS in_tail,
           word || ' ' || lead(word) OVER (PARTITION BY card_id, part_no ORDER BY word_no) AS pair
    FROM (
        SELECT card_id, part_no, list_position(part_words, '—') AS dash_no,
               generate_subscripts(part_words, 1) AS word_no, unnest(part_words) AS word
        FROM parts
    )
), pairs AS (
    SELECT words.*, in_tail AND coalesce(is_subtype, false) AS could_pair
    FROM words LEFT JOIN listed ON entry = pair
), chosen AS (
    -- In a run of overlapping possible pairs, reading from the left takes every other one.
    SELECT *, could_pair AND (word_no - max(word_no) FILTER (NOT could_pair) OVER (
                  PARTITION BY card_id, part_no ORDER BY word_no)) % 2 = 1 AS starts_pair
    FROM pairs
), terms AS (
    SELECT *, if(starts_pair, pair, word) AS term
    FROM chosen
    QUALIFY NOT lag(starts_pair, 1, false) OVER (PARTITION BY card_id, part_no ORDER BY word_no)
)
SELECT card_id, part_no, word_no, term,
       CASE WHEN in_tail THEN if(is_subtype, 'subtype', 'tail')
            WHEN is_supertype THEN 'supertype'
            WHEN is_type THEN 'type'
            ELSE 'head' END AS kind
FROM terms LEFT JOIN listed ON entry = term
WHERE word_no IS DISTINCT FROM dash_no
