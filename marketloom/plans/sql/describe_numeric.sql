-- Count, mean, sample std, extremes and exact quartiles per panel column.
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
), ins AS (
    SELECT ticker, date, insider_shares, insider_value, insider_transaction_count,
           CAST(sum(insider_shares) OVER w AS BIGINT) AS insider_cumulative_shares,
           sum(insider_value) OVER w AS insider_cumulative_value,
           CAST(sum(insider_transaction_count) OVER w AS BIGINT) AS insider_cumulative_transactions
    FROM attached WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)
), steps AS (
    SELECT *, coalesce(close - lag(close) OVER w, 0) AS d, row_number() OVER w AS n
    FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), ind AS (
    SELECT ticker, date, open, high, low, close, volume, dividends,
           CASE WHEN n >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
           CASE WHEN n >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS sma_200,
           CASE WHEN n >= 14 THEN avg(greatest(d, 0)) OVER (w ROWS 13 PRECEDING) END AS g,
           CASE WHEN n >= 14 THEN avg(greatest(-d, 0)) OVER (w ROWS 13 PRECEDING) END AS l,
           close / lag(close, 1) OVER w - 1 AS return_lag_1,
           close / lag(close, 5) OVER w - 1 AS return_lag_5,
           close / lag(close, 10) OVER w - 1 AS return_lag_10,
           close / lag(close, 20) OVER w - 1 AS return_lag_20,
           lead(close, 5) OVER w / close - 1 AS target
    FROM steps WINDOW w AS (PARTITION BY ticker ORDER BY date)
), panel AS (
    SELECT i.ticker, i.date, open, high, low, close, volume, dividends, sma_50, sma_200,
           CASE WHEN l = 0 THEN (CASE WHEN g > 0 THEN 100.0 END) ELSE 100 - 100 / (1 + g / l) END AS rsi,
           return_lag_1, return_lag_5, return_lag_10, return_lag_20, target,
           insider_shares, insider_value, insider_transaction_count,
           insider_cumulative_shares, insider_cumulative_value, insider_cumulative_transactions
    FROM ind i JOIN ins USING (ticker, date)
), wide AS (
    SELECT ticker, date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume, CAST(dividends AS DOUBLE) AS dividends, CAST(sma_50 AS DOUBLE) AS sma_50, CAST(sma_200 AS DOUBLE) AS sma_200, CAST(rsi AS DOUBLE) AS rsi, CAST(return_lag_1 AS DOUBLE) AS return_lag_1, CAST(return_lag_5 AS DOUBLE) AS return_lag_5, CAST(return_lag_10 AS DOUBLE) AS return_lag_10, CAST(return_lag_20 AS DOUBLE) AS return_lag_20, CAST(target AS DOUBLE) AS target, CAST(insider_shares AS DOUBLE) AS insider_shares, CAST(insider_value AS DOUBLE) AS insider_value, CAST(insider_transaction_count AS DOUBLE) AS insider_transaction_count, CAST(insider_cumulative_shares AS DOUBLE) AS insider_cumulative_shares, CAST(insider_cumulative_value AS DOUBLE) AS insider_cumulative_value, CAST(insider_cumulative_transactions AS DOUBLE) AS insider_cumulative_transactions FROM panel
), long AS (
    SELECT ticker, date, "column", x
    FROM wide UNPIVOT INCLUDE NULLS (x FOR "column" IN (open, high, low, close, volume, dividends, sma_50, sma_200, rsi, return_lag_1, return_lag_5, return_lag_10, return_lag_20, target, insider_shares, insider_value, insider_transaction_count, insider_cumulative_shares, insider_cumulative_value, insider_cumulative_transactions))
)
SELECT "column", count(CASE WHEN isfinite(x) THEN x END) AS count, avg(CASE WHEN isfinite(x) THEN x END) AS mean, stddev_samp(CASE WHEN isfinite(x) THEN x END) AS std, min(CASE WHEN isfinite(x) THEN x END) AS min,
       quantile_cont(CASE WHEN isfinite(x) THEN x END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(x) THEN x END, 0.5) AS median,
       quantile_cont(CASE WHEN isfinite(x) THEN x END, 0.75) AS q75, max(CASE WHEN isfinite(x) THEN x END) AS max
FROM long GROUP BY "column"
