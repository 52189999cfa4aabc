-- 14-bar RSI of the close with simple means of gains and losses.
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
), steps AS (
    SELECT ticker, date, coalesce(close - lag(close) OVER w, 0) AS d, row_number() OVER w AS n
    FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), means AS (
    SELECT *, CASE WHEN n >= 14 THEN avg(greatest(d, 0)) OVER (w ROWS 13 PRECEDING) END AS g,
              CASE WHEN n >= 14 THEN avg(greatest(-d, 0)) OVER (w ROWS 13 PRECEDING) END AS l
    FROM steps WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, CASE WHEN l = 0 THEN (CASE WHEN g > 0 THEN 100.0 END) ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM means
