-- Per daily bar: close, 50-bar average, 14-bar RSI and P/E from the latest
-- annual period ending on or before the bar, values carried forward.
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
), parsed AS (
    SELECT ticker, statement, frequency, item,
           CASE WHEN regexp_full_match(period_end, '\d{4}-\d{2}-\d{2}(T00:00:00\.000)?')
                THEN CAST(try_strptime(substr(period_end, 1, 10), '%Y-%m-%d') AS DATE) END AS period_end,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetch_id, fetched_at
    FROM statement_items
), curated_keyed AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker, statement, frequency, period_end, item
                              ORDER BY (value IS NOT NULL) DESC, fetched_at DESC, fetch_id DESC, value DESC) AS rn
    FROM parsed WHERE period_end IS NOT NULL
), curated AS (
    SELECT ticker, statement, frequency, period_end, item, value FROM curated_keyed WHERE rn = 1
), periods AS (
    SELECT DISTINCT ticker, period_end FROM curated WHERE frequency = 'annual'
), matched AS (
    SELECT b.ticker, b.date, b.close, p.period_end
    FROM daily_bars b ASOF LEFT JOIN periods p ON b.ticker = p.ticker AND b.date >= p.period_end
), matched_periods AS (
    SELECT DISTINCT ticker, period_end FROM matched WHERE period_end IS NOT NULL
), item_values AS (
    SELECT c.ticker, c.period_end, c.statement || ':' || c.item AS k, c.value
    FROM curated c JOIN matched_periods m USING (ticker, period_end)
    WHERE c.frequency = 'annual' AND c.value IS NOT NULL
), carried AS (
    SELECT m.ticker, m.period_end, v.k, arg_max(v.value, v.period_end) AS value
    FROM matched_periods m JOIN item_values v ON v.ticker = m.ticker AND v.period_end <= m.period_end
    GROUP BY ALL
), eps AS (
    SELECT ticker, period_end,
           max(value) FILTER (WHERE k = 'income_stmt:Net Income') AS ni,
           max(value) FILTER (WHERE k = 'balance_sheet:Share Issued') AS sh
    FROM carried GROUP BY ALL
), steps AS (
    SELECT m.ticker, m.date, m.close,
           coalesce(m.close - lag(m.close) OVER w, 0) AS d,
           row_number() OVER w AS n,
           CASE WHEN e.sh IS NOT NULL AND e.sh <> 0 AND isfinite(e.ni / e.sh) THEN e.ni / e.sh END AS eps
    FROM matched m LEFT JOIN eps e USING (ticker, period_end)
    WINDOW w AS (PARTITION BY m.ticker ORDER BY m.date)
), means AS (
    SELECT *,
           CASE WHEN n >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
           CASE WHEN n >= 14 THEN avg(greatest(d, 0)) OVER (w ROWS 13 PRECEDING) END AS g,
           CASE WHEN n >= 14 THEN avg(greatest(-d, 0)) OVER (w ROWS 13 PRECEDING) END AS l
    FROM steps
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, close, sma_50,
       CASE WHEN l = 0 THEN (CASE WHEN g > 0 THEN 100.0 END) ELSE 100 - 100 / (1 + g / l) END AS rsi,
       eps,
       CASE WHEN eps IS NOT NULL AND eps <> 0 AND isfinite(close / eps) THEN close / eps END AS pe_ratio
FROM means
