-- Zero-based codes of the listing text columns in code-point order ('nan' for NULL).
WITH long AS (
    SELECT 'market' AS "column", coalesce(market, 'nan') AS value FROM listings
    UNION ALL SELECT 'sector', coalesce(sector, 'nan') FROM listings
    UNION ALL SELECT 'currency', coalesce(currency, 'nan') FROM listings
), counted AS (
    SELECT "column", value, count(*) AS n_rows FROM long GROUP BY ALL
)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code, n_rows
FROM counted
