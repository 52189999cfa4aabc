-- One row per distinct trade across fetches.
WITH clean_trades AS (
    SELECT ticker, CAST(timezone('Europe/London', start_date) AS DATE) AS trade_date,
           insider, position, "transaction", shares, value, ownership, url,
           min(fetched_at) AS first_seen, count(DISTINCT fetch_id) AS n_fetches
    FROM insider_trades
    GROUP BY ticker, start_date, insider, position, "transaction", shares, value, ownership, url
)
SELECT * FROM clean_trades
