-- Pearson r of every pair of panel columns over rows where both are finite.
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
), pairs AS (
    SELECT unnest([
        {'a': 'open', 'b': 'high', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(high)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(high) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(high) THEN CAST(high AS DOUBLE) END)},
        {'a': 'open', 'b': 'low', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(low)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(low) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(low) THEN CAST(low AS DOUBLE) END)},
        {'a': 'open', 'b': 'close', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(close)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(close) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(close) THEN CAST(close AS DOUBLE) END)},
        {'a': 'open', 'b': 'volume', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(volume)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(volume) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(volume) THEN CAST(volume AS DOUBLE) END)},
        {'a': 'open', 'b': 'dividends', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(dividends)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(dividends) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(dividends) THEN CAST(dividends AS DOUBLE) END)},
        {'a': 'open', 'b': 'sma_50', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(sma_50)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(sma_50) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(sma_50) THEN CAST(sma_50 AS DOUBLE) END)},
        {'a': 'open', 'b': 'sma_200', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(sma_200)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(sma_200) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(sma_200) THEN CAST(sma_200 AS DOUBLE) END)},
        {'a': 'open', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(rsi) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'open', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(return_lag_1) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'open', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(return_lag_5) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'open', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(return_lag_10) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'open', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(return_lag_20) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'open', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(target) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'open', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(insider_shares) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'open', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(insider_value) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'open', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(insider_transaction_count) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'open', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(insider_cumulative_shares) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'open', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(insider_cumulative_value) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'open', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(open) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(open) AND isfinite(insider_cumulative_transactions) THEN CAST(open AS DOUBLE) END, CASE WHEN isfinite(open) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'high', 'b': 'low', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(low)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(low) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(low) THEN CAST(low AS DOUBLE) END)},
        {'a': 'high', 'b': 'close', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(close)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(close) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(close) THEN CAST(close AS DOUBLE) END)},
        {'a': 'high', 'b': 'volume', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(volume)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(volume) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(volume) THEN CAST(volume AS DOUBLE) END)},
        {'a': 'high', 'b': 'dividends', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(dividends)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(dividends) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(dividends) THEN CAST(dividends AS DOUBLE) END)},
        {'a': 'high', 'b': 'sma_50', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(sma_50)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(sma_50) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(sma_50) THEN CAST(sma_50 AS DOUBLE) END)},
        {'a': 'high', 'b': 'sma_200', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(sma_200)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(sma_200) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(sma_200) THEN CAST(sma_200 AS DOUBLE) END)},
        {'a': 'high', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(rsi) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'high', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(return_lag_1) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'high', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(return_lag_5) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'high', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(return_lag_10) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'high', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(return_lag_20) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'high', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(target) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'high', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(insider_shares) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'high', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(insider_value) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'high', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(insider_transaction_count) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'high', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(insider_cumulative_shares) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'high', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(insider_cumulative_value) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'high', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(high) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(high) AND isfinite(insider_cumulative_transactions) THEN CAST(high AS DOUBLE) END, CASE WHEN isfinite(high) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'low', 'b': 'close', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(close)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(close) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(close) THEN CAST(close AS DOUBLE) END)},
        {'a': 'low', 'b': 'volume', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(volume)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(volume) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(volume) THEN CAST(volume AS DOUBLE) END)},
        {'a': 'low', 'b': 'dividends', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(dividends)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(dividends) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(dividends) THEN CAST(dividends AS DOUBLE) END)},
        {'a': 'low', 'b': 'sma_50', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(sma_50)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(sma_50) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(sma_50) THEN CAST(sma_50 AS DOUBLE) END)},
        {'a': 'low', 'b': 'sma_200', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(sma_200)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(sma_200) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(sma_200) THEN CAST(sma_200 AS DOUBLE) END)},
        {'a': 'low', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(rsi) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'low', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(return_lag_1) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'low', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(return_lag_5) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'low', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(return_lag_10) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'low', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(return_lag_20) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'low', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(target) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'low', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(insider_shares) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'low', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(insider_value) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'low', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(insider_transaction_count) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'low', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(insider_cumulative_shares) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'low', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(insider_cumulative_value) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'low', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(low) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(low) AND isfinite(insider_cumulative_transactions) THEN CAST(low AS DOUBLE) END, CASE WHEN isfinite(low) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'close', 'b': 'volume', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(volume)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(volume) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(volume) THEN CAST(volume AS DOUBLE) END)},
        {'a': 'close', 'b': 'dividends', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(dividends)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(dividends) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(dividends) THEN CAST(dividends AS DOUBLE) END)},
        {'a': 'close', 'b': 'sma_50', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(sma_50)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(sma_50) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(sma_50) THEN CAST(sma_50 AS DOUBLE) END)},
        {'a': 'close', 'b': 'sma_200', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(sma_200)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(sma_200) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(sma_200) THEN CAST(sma_200 AS DOUBLE) END)},
        {'a': 'close', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(rsi) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'close', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(return_lag_1) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'close', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(return_lag_5) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'close', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(return_lag_10) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'close', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(return_lag_20) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'close', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(target) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'close', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(insider_shares) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'close', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(insider_value) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'close', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(insider_transaction_count) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'close', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(insider_cumulative_shares) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'close', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(insider_cumulative_value) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'close', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(close) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(close) AND isfinite(insider_cumulative_transactions) THEN CAST(close AS DOUBLE) END, CASE WHEN isfinite(close) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'volume', 'b': 'dividends', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(dividends)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(dividends) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(dividends) THEN CAST(dividends AS DOUBLE) END)},
        {'a': 'volume', 'b': 'sma_50', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(sma_50)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(sma_50) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(sma_50) THEN CAST(sma_50 AS DOUBLE) END)},
        {'a': 'volume', 'b': 'sma_200', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(sma_200)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(sma_200) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(sma_200) THEN CAST(sma_200 AS DOUBLE) END)},
        {'a': 'volume', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(rsi) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'volume', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(return_lag_1) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'volume', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(return_lag_5) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'volume', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(return_lag_10) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'volume', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(return_lag_20) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'volume', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(target) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'volume', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(insider_shares) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'volume', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(insider_value) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'volume', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(insider_transaction_count) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'volume', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(insider_cumulative_shares) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'volume', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(insider_cumulative_value) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'volume', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(volume) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(volume) AND isfinite(insider_cumulative_transactions) THEN CAST(volume AS DOUBLE) END, CASE WHEN isfinite(volume) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'sma_50', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(sma_50)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(sma_50) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(sma_50) THEN CAST(sma_50 AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'sma_200', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(sma_200)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(sma_200) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(sma_200) THEN CAST(sma_200 AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(rsi) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(return_lag_1) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(return_lag_5) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(return_lag_10) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(return_lag_20) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(target) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(insider_shares) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(insider_value) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(insider_transaction_count) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(insider_cumulative_shares) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(insider_cumulative_value) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'dividends', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(dividends) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(dividends) AND isfinite(insider_cumulative_transactions) THEN CAST(dividends AS DOUBLE) END, CASE WHEN isfinite(dividends) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'sma_200', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(sma_200)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(sma_200) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(sma_200) THEN CAST(sma_200 AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(rsi) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(return_lag_1) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(return_lag_5) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(return_lag_10) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(return_lag_20) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(target) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(insider_shares) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(insider_value) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(insider_transaction_count) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(insider_cumulative_shares) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(insider_cumulative_value) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'sma_50', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(sma_50) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(sma_50) AND isfinite(insider_cumulative_transactions) THEN CAST(sma_50 AS DOUBLE) END, CASE WHEN isfinite(sma_50) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'rsi', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(rsi)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(rsi) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(rsi) THEN CAST(rsi AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(return_lag_1) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(return_lag_5) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(return_lag_10) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(return_lag_20) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(target) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(insider_shares) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(insider_value) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(insider_transaction_count) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(insider_cumulative_shares) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(insider_cumulative_value) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'sma_200', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(sma_200) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(sma_200) AND isfinite(insider_cumulative_transactions) THEN CAST(sma_200 AS DOUBLE) END, CASE WHEN isfinite(sma_200) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'return_lag_1', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(return_lag_1)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(return_lag_1) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(return_lag_1) THEN CAST(return_lag_1 AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(return_lag_5) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(return_lag_10) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(return_lag_20) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(target) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(insider_shares) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(insider_value) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(insider_transaction_count) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(insider_cumulative_shares) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(insider_cumulative_value) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'rsi', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(rsi) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(rsi) AND isfinite(insider_cumulative_transactions) THEN CAST(rsi AS DOUBLE) END, CASE WHEN isfinite(rsi) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'return_lag_5', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(return_lag_5)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(return_lag_5) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(return_lag_5) THEN CAST(return_lag_5 AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(return_lag_10) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(return_lag_20) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(target) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(insider_shares) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(insider_value) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(insider_transaction_count) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(insider_cumulative_shares) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(insider_cumulative_value) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'return_lag_1', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(return_lag_1) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(return_lag_1) AND isfinite(insider_cumulative_transactions) THEN CAST(return_lag_1 AS DOUBLE) END, CASE WHEN isfinite(return_lag_1) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'return_lag_10', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(return_lag_10)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(return_lag_10) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(return_lag_10) THEN CAST(return_lag_10 AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(return_lag_20) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(target) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(insider_shares) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(insider_value) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(insider_transaction_count) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(insider_cumulative_shares) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(insider_cumulative_value) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'return_lag_5', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(return_lag_5) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(return_lag_5) AND isfinite(insider_cumulative_transactions) THEN CAST(return_lag_5 AS DOUBLE) END, CASE WHEN isfinite(return_lag_5) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'return_lag_20', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(return_lag_20)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(return_lag_20) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(return_lag_20) THEN CAST(return_lag_20 AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(target) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(insider_shares) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(insider_value) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(insider_transaction_count) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(insider_cumulative_shares) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(insider_cumulative_value) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'return_lag_10', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(return_lag_10) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(return_lag_10) AND isfinite(insider_cumulative_transactions) THEN CAST(return_lag_10 AS DOUBLE) END, CASE WHEN isfinite(return_lag_10) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'return_lag_20', 'b': 'target', 'n': count(*) FILTER (WHERE isfinite(return_lag_20) AND isfinite(target)), 'r': corr(CASE WHEN isfinite(return_lag_20) AND isfinite(target) THEN CAST(return_lag_20 AS DOUBLE) END, CASE WHEN isfinite(return_lag_20) AND isfinite(target) THEN CAST(target AS DOUBLE) END)},
        {'a': 'return_lag_20', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_20) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(return_lag_20) AND isfinite(insider_shares) THEN CAST(return_lag_20 AS DOUBLE) END, CASE WHEN isfinite(return_lag_20) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'return_lag_20', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_20) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(return_lag_20) AND isfinite(insider_value) THEN CAST(return_lag_20 AS DOUBLE) END, CASE WHEN isfinite(return_lag_20) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'return_lag_20', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(return_lag_20) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(return_lag_20) AND isfinite(insider_transaction_count) THEN CAST(return_lag_20 AS DOUBLE) END, CASE WHEN isfinite(return_lag_20) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'return_lag_20', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(return_lag_20) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(return_lag_20) AND isfinite(insider_cumulative_shares) THEN CAST(return_lag_20 AS DOUBLE) END, CASE WHEN isfinite(return_lag_20) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'return_lag_20', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(return_lag_20) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(return_lag_20) AND isfinite(insider_cumulative_value) THEN CAST(return_lag_20 AS DOUBLE) END, CASE WHEN isfinite(return_lag_20) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'return_lag_20', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(return_lag_20) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(return_lag_20) AND isfinite(insider_cumulative_transactions) THEN CAST(return_lag_20 AS DOUBLE) END, CASE WHEN isfinite(return_lag_20) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'target', 'b': 'insider_shares', 'n': count(*) FILTER (WHERE isfinite(target) AND isfinite(insider_shares)), 'r': corr(CASE WHEN isfinite(target) AND isfinite(insider_shares) THEN CAST(target AS DOUBLE) END, CASE WHEN isfinite(target) AND isfinite(insider_shares) THEN CAST(insider_shares AS DOUBLE) END)},
        {'a': 'target', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(target) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(target) AND isfinite(insider_value) THEN CAST(target AS DOUBLE) END, CASE WHEN isfinite(target) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'target', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(target) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(target) AND isfinite(insider_transaction_count) THEN CAST(target AS DOUBLE) END, CASE WHEN isfinite(target) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'target', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(target) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(target) AND isfinite(insider_cumulative_shares) THEN CAST(target AS DOUBLE) END, CASE WHEN isfinite(target) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'target', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(target) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(target) AND isfinite(insider_cumulative_value) THEN CAST(target AS DOUBLE) END, CASE WHEN isfinite(target) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'target', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(target) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(target) AND isfinite(insider_cumulative_transactions) THEN CAST(target AS DOUBLE) END, CASE WHEN isfinite(target) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'insider_shares', 'b': 'insider_value', 'n': count(*) FILTER (WHERE isfinite(insider_shares) AND isfinite(insider_value)), 'r': corr(CASE WHEN isfinite(insider_shares) AND isfinite(insider_value) THEN CAST(insider_shares AS DOUBLE) END, CASE WHEN isfinite(insider_shares) AND isfinite(insider_value) THEN CAST(insider_value AS DOUBLE) END)},
        {'a': 'insider_shares', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(insider_shares) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(insider_shares) AND isfinite(insider_transaction_count) THEN CAST(insider_shares AS DOUBLE) END, CASE WHEN isfinite(insider_shares) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'insider_shares', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(insider_shares) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(insider_shares) AND isfinite(insider_cumulative_shares) THEN CAST(insider_shares AS DOUBLE) END, CASE WHEN isfinite(insider_shares) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'insider_shares', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(insider_shares) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(insider_shares) AND isfinite(insider_cumulative_value) THEN CAST(insider_shares AS DOUBLE) END, CASE WHEN isfinite(insider_shares) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'insider_shares', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(insider_shares) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(insider_shares) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_shares AS DOUBLE) END, CASE WHEN isfinite(insider_shares) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'insider_value', 'b': 'insider_transaction_count', 'n': count(*) FILTER (WHERE isfinite(insider_value) AND isfinite(insider_transaction_count)), 'r': corr(CASE WHEN isfinite(insider_value) AND isfinite(insider_transaction_count) THEN CAST(insider_value AS DOUBLE) END, CASE WHEN isfinite(insider_value) AND isfinite(insider_transaction_count) THEN CAST(insider_transaction_count AS DOUBLE) END)},
        {'a': 'insider_value', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(insider_value) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(insider_value) AND isfinite(insider_cumulative_shares) THEN CAST(insider_value AS DOUBLE) END, CASE WHEN isfinite(insider_value) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'insider_value', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(insider_value) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(insider_value) AND isfinite(insider_cumulative_value) THEN CAST(insider_value AS DOUBLE) END, CASE WHEN isfinite(insider_value) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'insider_value', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(insider_value) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(insider_value) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_value AS DOUBLE) END, CASE WHEN isfinite(insider_value) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'insider_transaction_count', 'b': 'insider_cumulative_shares', 'n': count(*) FILTER (WHERE isfinite(insider_transaction_count) AND isfinite(insider_cumulative_shares)), 'r': corr(CASE WHEN isfinite(insider_transaction_count) AND isfinite(insider_cumulative_shares) THEN CAST(insider_transaction_count AS DOUBLE) END, CASE WHEN isfinite(insider_transaction_count) AND isfinite(insider_cumulative_shares) THEN CAST(insider_cumulative_shares AS DOUBLE) END)},
        {'a': 'insider_transaction_count', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(insider_transaction_count) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(insider_transaction_count) AND isfinite(insider_cumulative_value) THEN CAST(insider_transaction_count AS DOUBLE) END, CASE WHEN isfinite(insider_transaction_count) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'insider_transaction_count', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(insider_transaction_count) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(insider_transaction_count) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_transaction_count AS DOUBLE) END, CASE WHEN isfinite(insider_transaction_count) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'insider_cumulative_shares', 'b': 'insider_cumulative_value', 'n': count(*) FILTER (WHERE isfinite(insider_cumulative_shares) AND isfinite(insider_cumulative_value)), 'r': corr(CASE WHEN isfinite(insider_cumulative_shares) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_shares AS DOUBLE) END, CASE WHEN isfinite(insider_cumulative_shares) AND isfinite(insider_cumulative_value) THEN CAST(insider_cumulative_value AS DOUBLE) END)},
        {'a': 'insider_cumulative_shares', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(insider_cumulative_shares) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(insider_cumulative_shares) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_shares AS DOUBLE) END, CASE WHEN isfinite(insider_cumulative_shares) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)},
        {'a': 'insider_cumulative_value', 'b': 'insider_cumulative_transactions', 'n': count(*) FILTER (WHERE isfinite(insider_cumulative_value) AND isfinite(insider_cumulative_transactions)), 'r': corr(CASE WHEN isfinite(insider_cumulative_value) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_value AS DOUBLE) END, CASE WHEN isfinite(insider_cumulative_value) AND isfinite(insider_cumulative_transactions) THEN CAST(insider_cumulative_transactions AS DOUBLE) END)}
    ]) AS p FROM panel
)
SELECT p.a AS column_a, p.b AS column_b, CAST(p.n AS BIGINT) AS n_pairs,
       CASE WHEN p.n >= 2 AND NOT isnan(p.r) THEN p.r END AS r
FROM pairs
