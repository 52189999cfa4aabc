-- 5- and 20-bar means of insider shares and their difference.
WITH landed AS (
    SELECT ticker,
           CAST(timezone('Europe/London', bar_time) AS DATE) AS date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, dividends, stock_splits, fetch_id, fetched_at
    FROM price_bars
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM landed
), daily_bars AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, fetch_id
    FROM ranked
    WHERE rn = 1 AND close IS NOT NULL AND close > 0
      AND coalesce(open > 0, TRUE) AND coalesce(high > 0, TRUE) AND coalesce(low > 0, TRUE)
      AND NOT coalesce(high < low, FALSE)
), clean_trades AS (
    SELECT ticker, CAST(timezone('Europe/London', start_date) AS DATE) AS trade_date,
           insider, position, "transaction", shares, value, ownership, url,
           min(fetched_at) AS first_seen, count(DISTINCT fetch_id) AS n_fetches
    FROM insider_trades
    GROUP BY ticker, start_date, insider, position, "transaction", shares, value, ownership, url
), totals AS (
    SELECT ticker, trade_date, CAST(coalesce(sum(shares), 0) AS BIGINT) AS shares,
       coalesce(sum(value), 0.0) AS value, count(insider) AS transaction_count
FROM clean_trades GROUP BY ticker, trade_date
), attached AS (
    SELECT b.ticker, b.date, coalesce(t.shares, 0) AS insider_shares, coalesce(t.value, 0.0) AS insider_value,
           coalesce(t.transaction_count, 0) AS insider_transaction_count
    FROM daily_bars b ASOF LEFT JOIN totals t ON b.ticker = t.ticker AND b.date >= t.trade_date
), a AS (
SELECT ticker, date, insider_shares, insider_value, insider_transaction_count,
       CAST(sum(insider_shares) OVER w AS BIGINT) AS insider_cumulative_shares,
       sum(insider_value) OVER w AS insider_cumulative_value,
       CAST(sum(insider_transaction_count) OVER w AS BIGINT) AS insider_cumulative_transactions
FROM attached WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)
)
SELECT ticker, date,
       avg(insider_shares) OVER (w ROWS 4 PRECEDING) AS insider_ma5,
       avg(insider_shares) OVER (w ROWS 19 PRECEDING) AS insider_ma20,
       avg(insider_shares) OVER (w ROWS 4 PRECEDING) - avg(insider_shares) OVER (w ROWS 19 PRECEDING) AS insider_crossover
FROM a WINDOW w AS (PARTITION BY ticker ORDER BY date)
