-- Close, P/E, debt to equity and ROE lagged by 1, 2, 3, 5, 10 and 20 bars.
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
), item_cols AS (
    SELECT ticker, period_end,
           max(value) FILTER (WHERE k = 'income_stmt:Net Income') AS ni,
           max(value) FILTER (WHERE k = 'balance_sheet:Share Issued') AS sh,
           max(value) FILTER (WHERE k = 'balance_sheet:Common Stock Equity') AS cse,
           max(value) FILTER (WHERE k = 'balance_sheet:Total Debt') AS debt
    FROM carried GROUP BY ALL
), x AS (
    SELECT m.ticker, m.date, m.close,
           CASE WHEN (CASE WHEN (i.sh) <> 0 AND isfinite((i.ni) / (i.sh)) THEN (i.ni) / (i.sh) END) <> 0 AND isfinite((m.close) / (CASE WHEN (i.sh) <> 0 AND isfinite((i.ni) / (i.sh)) THEN (i.ni) / (i.sh) END)) THEN (m.close) / (CASE WHEN (i.sh) <> 0 AND isfinite((i.ni) / (i.sh)) THEN (i.ni) / (i.sh) END) END AS pe_ratio,
           CASE WHEN (i.cse) <> 0 AND isfinite((i.debt) / (i.cse)) THEN (i.debt) / (i.cse) END AS debt_equity_ratio,
           CASE WHEN (i.cse) <> 0 AND isfinite((i.ni) / (i.cse)) THEN (i.ni) / (i.cse) END AS roe
    FROM matched m LEFT JOIN item_cols i USING (ticker, period_end)
)
SELECT ticker, date,
       lag(close, 1) OVER w AS close_lag_1,
       lag(close, 2) OVER w AS close_lag_2,
       lag(close, 3) OVER w AS close_lag_3,
       lag(close, 5) OVER w AS close_lag_5,
       lag(close, 10) OVER w AS close_lag_10,
       lag(close, 20) OVER w AS close_lag_20,
       lag(pe_ratio, 1) OVER w AS pe_ratio_lag_1,
       lag(pe_ratio, 2) OVER w AS pe_ratio_lag_2,
       lag(pe_ratio, 3) OVER w AS pe_ratio_lag_3,
       lag(pe_ratio, 5) OVER w AS pe_ratio_lag_5,
       lag(pe_ratio, 10) OVER w AS pe_ratio_lag_10,
       lag(pe_ratio, 20) OVER w AS pe_ratio_lag_20,
       lag(debt_equity_ratio, 1) OVER w AS debt_equity_ratio_lag_1,
       lag(debt_equity_ratio, 2) OVER w AS debt_equity_ratio_lag_2,
       lag(debt_equity_ratio, 3) OVER w AS debt_equity_ratio_lag_3,
       lag(debt_equity_ratio, 5) OVER w AS debt_equity_ratio_lag_5,
       lag(debt_equity_ratio, 10) OVER w AS debt_equity_ratio_lag_10,
       lag(debt_equity_ratio, 20) OVER w AS debt_equity_ratio_lag_20,
       lag(roe, 1) OVER w AS roe_lag_1,
       lag(roe, 2) OVER w AS roe_lag_2,
       lag(roe, 3) OVER w AS roe_lag_3,
       lag(roe, 5) OVER w AS roe_lag_5,
       lag(roe, 10) OVER w AS roe_lag_10,
       lag(roe, 20) OVER w AS roe_lag_20
FROM x WINDOW w AS (PARTITION BY ticker ORDER BY date)
