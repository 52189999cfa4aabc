-- True range per bar and its 14-bar mean.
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
    SELECT ticker, date,
           last_value(high IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS h,
           last_value(low IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS l,
           lag(close) OVER w AS pc
    FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), t AS (
    SELECT ticker, date,
           CASE WHEN pc IS NULL THEN h - l
                ELSE greatest(h - l, abs(h - pc), abs(l - pc)) END AS true_range
    FROM f
)
SELECT ticker, date, true_range,
       CASE WHEN count(true_range) OVER w14 = 14 THEN avg(true_range) OVER w14 END AS atr
FROM t WINDOW w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
