-- Per ticker and trade day: summed shares and value, named-insider trade count.
WITH clean_trades AS (
    SELECT ticker, CAST(timezone('Europe/London', start_date) AS DATE) AS trade_date,
           insider, position, "transaction", shares, value, ownership, url,
           min(fetched_at) AS first_seen, count(DISTINCT fetch_id) AS n_fetches
    FROM insider_trades
    GROUP BY ticker, start_date, insider, position, "transaction", shares, value, ownership, url
)
SELECT ticker, trade_date, CAST(coalesce(sum(shares), 0) AS BIGINT) AS shares,
       coalesce(sum(value), 0.0) AS value, count(insider) AS transaction_count
FROM clean_trades GROUP BY ticker, trade_date
