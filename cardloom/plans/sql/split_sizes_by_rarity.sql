WITH classes AS (
    SELECT rarity_numeric, count(*) AS n, sum(count(*)) OVER () AS total,
           (3 * total + 9) // 10 AS places
    FROM card_features
    WHERE rarity_numeric IS NOT NULL
    GROUP BY rarity_numeric
), quotas AS (
    SELECT rarity_numeric, n, places * n // total + (
               row_number() OVER (ORDER BY places * n % total DESC, rarity_numeric)
               <= places - sum(places * n // total) OVER ()
           )::INT AS n_test
    FROM classes
)
SELECT rarity_numeric, (n - n_test)::BIGINT AS n_train, n_test::BIGINT AS n_test, 0 AS n_unlabelled
FROM quotas
UNION ALL
SELECT NULL, 0, 0, count(*) FROM card_features WHERE rarity_numeric IS NULL HAVING count(*) > 0
