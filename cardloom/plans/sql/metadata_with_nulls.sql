-- The metadata with NaN and empty text turned into null.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (SELECT * REPLACE (if(isnan(cmc), NULL, cmc + 0) AS cmc) FROM card_metadata)
