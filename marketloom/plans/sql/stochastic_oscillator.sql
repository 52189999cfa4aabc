-- 14-bar stochastic %K and its 3-bar mean %D.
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
), f AS (
    SELECT ticker, date, close,
           last_value(high IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS h,
           last_value(low IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS l
    FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), k AS (
    SELECT ticker, date, close,
           CASE WHEN count(l) OVER w14 = 14 THEN min(l) OVER w14 END AS lo,
           CASE WHEN count(h) OVER w14 = 14 THEN max(h) OVER w14 END AS hi
    FROM f WINDOW w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
), s AS (
    SELECT ticker, date, CASE WHEN hi <> lo THEN 100 * (close - lo) / (hi - lo) END AS stoch_k FROM k
)
SELECT ticker, date, stoch_k,
       CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
FROM s WINDOW w3 AS (PARTITION BY ticker ORDER BY date ROWS 2 PRECEDING)
