-- Panel rows whose |z| exceeds three in every panel column.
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
), z AS (
    SELECT ticker, date, abs((CAST(open AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(open AS DOUBLE)) THEN CAST(open AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(open AS DOUBLE)) THEN CAST(open AS DOUBLE) END) FROM panel), 0)) AS z_open, abs((CAST(high AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(high AS DOUBLE)) THEN CAST(high AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(high AS DOUBLE)) THEN CAST(high AS DOUBLE) END) FROM panel), 0)) AS z_high, abs((CAST(low AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(low AS DOUBLE)) THEN CAST(low AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(low AS DOUBLE)) THEN CAST(low AS DOUBLE) END) FROM panel), 0)) AS z_low, abs((CAST(close AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(close AS DOUBLE)) THEN CAST(close AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(close AS DOUBLE)) THEN CAST(close AS DOUBLE) END) FROM panel), 0)) AS z_close, abs((CAST(volume AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(volume AS DOUBLE)) THEN CAST(volume AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(volume AS DOUBLE)) THEN CAST(volume AS DOUBLE) END) FROM panel), 0)) AS z_volume, abs((CAST(dividends AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(dividends AS DOUBLE)) THEN CAST(dividends AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(dividends AS DOUBLE)) THEN CAST(dividends AS DOUBLE) END) FROM panel), 0)) AS z_dividends, abs((CAST(sma_50 AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(sma_50 AS DOUBLE)) THEN CAST(sma_50 AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(sma_50 AS DOUBLE)) THEN CAST(sma_50 AS DOUBLE) END) FROM panel), 0)) AS z_sma_50, abs((CAST(sma_200 AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(sma_200 AS DOUBLE)) THEN CAST(sma_200 AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(sma_200 AS DOUBLE)) THEN CAST(sma_200 AS DOUBLE) END) FROM panel), 0)) AS z_sma_200, abs((CAST(rsi AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(rsi AS DOUBLE)) THEN CAST(rsi AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(rsi AS DOUBLE)) THEN CAST(rsi AS DOUBLE) END) FROM panel), 0)) AS z_rsi, abs((CAST(return_lag_1 AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(return_lag_1 AS DOUBLE)) THEN CAST(return_lag_1 AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(return_lag_1 AS DOUBLE)) THEN CAST(return_lag_1 AS DOUBLE) END) FROM panel), 0)) AS z_return_lag_1, abs((CAST(return_lag_5 AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(return_lag_5 AS DOUBLE)) THEN CAST(return_lag_5 AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(return_lag_5 AS DOUBLE)) THEN CAST(return_lag_5 AS DOUBLE) END) FROM panel), 0)) AS z_return_lag_5, abs((CAST(return_lag_10 AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(return_lag_10 AS DOUBLE)) THEN CAST(return_lag_10 AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(return_lag_10 AS DOUBLE)) THEN CAST(return_lag_10 AS DOUBLE) END) FROM panel), 0)) AS z_return_lag_10, abs((CAST(return_lag_20 AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(return_lag_20 AS DOUBLE)) THEN CAST(return_lag_20 AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(return_lag_20 AS DOUBLE)) THEN CAST(return_lag_20 AS DOUBLE) END) FROM panel), 0)) AS z_return_lag_20, abs((CAST(target AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(target AS DOUBLE)) THEN CAST(target AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(target AS DOUBLE)) THEN CAST(target AS DOUBLE) END) FROM panel), 0)) AS z_target, abs((CAST(insider_shares AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(insider_shares AS DOUBLE)) THEN CAST(insider_shares AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(insider_shares AS DOUBLE)) THEN CAST(insider_shares AS DOUBLE) END) FROM panel), 0)) AS z_insider_shares, abs((CAST(insider_value AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(insider_value AS DOUBLE)) THEN CAST(insider_value AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(insider_value AS DOUBLE)) THEN CAST(insider_value AS DOUBLE) END) FROM panel), 0)) AS z_insider_value, abs((CAST(insider_transaction_count AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(insider_transaction_count AS DOUBLE)) THEN CAST(insider_transaction_count AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(insider_transaction_count AS DOUBLE)) THEN CAST(insider_transaction_count AS DOUBLE) END) FROM panel), 0)) AS z_insider_transaction_count, abs((CAST(insider_cumulative_shares AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(insider_cumulative_shares AS DOUBLE)) THEN CAST(insider_cumulative_shares AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(insider_cumulative_shares AS DOUBLE)) THEN CAST(insider_cumulative_shares AS DOUBLE) END) FROM panel), 0)) AS z_insider_cumulative_shares, abs((CAST(insider_cumulative_value AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(insider_cumulative_value AS DOUBLE)) THEN CAST(insider_cumulative_value AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(insider_cumulative_value AS DOUBLE)) THEN CAST(insider_cumulative_value AS DOUBLE) END) FROM panel), 0)) AS z_insider_cumulative_value, abs((CAST(insider_cumulative_transactions AS DOUBLE) - (SELECT avg(CASE WHEN isfinite(CAST(insider_cumulative_transactions AS DOUBLE)) THEN CAST(insider_cumulative_transactions AS DOUBLE) END) FROM panel)) / nullif((SELECT stddev_pop(CASE WHEN isfinite(CAST(insider_cumulative_transactions AS DOUBLE)) THEN CAST(insider_cumulative_transactions AS DOUBLE) END) FROM panel), 0)) AS z_insider_cumulative_transactions FROM panel
)
SELECT ticker, date, least(z_open, z_high, z_low, z_close, z_volume, z_dividends, z_sma_50, z_sma_200, z_rsi, z_return_lag_1, z_return_lag_5, z_return_lag_10, z_return_lag_20, z_target, z_insider_shares, z_insider_value, z_insider_transaction_count, z_insider_cumulative_shares, z_insider_cumulative_value, z_insider_cumulative_transactions) AS min_abs_z FROM z WHERE coalesce(z_open > 3, FALSE) AND coalesce(z_high > 3, FALSE) AND coalesce(z_low > 3, FALSE) AND coalesce(z_close > 3, FALSE) AND coalesce(z_volume > 3, FALSE) AND coalesce(z_dividends > 3, FALSE) AND coalesce(z_sma_50 > 3, FALSE) AND coalesce(z_sma_200 > 3, FALSE) AND coalesce(z_rsi > 3, FALSE) AND coalesce(z_return_lag_1 > 3, FALSE) AND coalesce(z_return_lag_5 > 3, FALSE) AND coalesce(z_return_lag_10 > 3, FALSE) AND coalesce(z_return_lag_20 > 3, FALSE) AND coalesce(z_target > 3, FALSE) AND coalesce(z_insider_shares > 3, FALSE) AND coalesce(z_insider_value > 3, FALSE) AND coalesce(z_insider_transaction_count > 3, FALSE) AND coalesce(z_insider_cumulative_shares > 3, FALSE) AND coalesce(z_insider_cumulative_value > 3, FALSE) AND coalesce(z_insider_cumulative_transactions > 3, FALSE)
