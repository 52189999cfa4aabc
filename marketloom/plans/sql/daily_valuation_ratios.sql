-- Daily valuation ratios from the close and the carried statement values.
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
           max(value) FILTER (WHERE k = 'balance_sheet:Total Debt') AS debt,
           max(value) FILTER (WHERE k = 'balance_sheet:Cash And Cash Equivalents') AS cash,
           max(value) FILTER (WHERE k = 'income_stmt:EBITDA') AS ebitda,
           max(value) FILTER (WHERE k = 'cashflow:Free Cash Flow') AS fcf,
           max(value) FILTER (WHERE k = 'income_stmt:Diluted Average Shares') AS das,
           max(value) FILTER (WHERE k = 'income_stmt:Total Revenue') AS rev
    FROM carried GROUP BY ALL
), bar_values AS (
    SELECT m.ticker, m.date, b.close, b.dividends, i.*  EXCLUDE (ticker, period_end)
    FROM matched m JOIN daily_bars b USING (ticker, date) LEFT JOIN item_cols i USING (ticker, period_end)
), v AS (
    SELECT ticker, date, close, CASE WHEN (sh) <> 0 AND isfinite((ni) / (sh)) THEN (ni) / (sh) END AS eps,
           CASE WHEN isfinite(close * sh) THEN close * sh END AS market_cap, cse, sh, debt, cash, ebitda, fcf, das
    FROM bar_values
), v2 AS (
    SELECT *, CASE WHEN (eps) <> 0 AND isfinite((close) / (eps)) THEN (close) / (eps) END AS pe_ratio,
           CASE WHEN isfinite(market_cap + debt - cash) THEN market_cap + debt - cash END AS enterprise_value
    FROM v
)
SELECT ticker, date, eps, pe_ratio, CASE WHEN (CASE WHEN (sh) <> 0 AND isfinite((cse) / (sh)) THEN (cse) / (sh) END) <> 0 AND isfinite((close) / (CASE WHEN (sh) <> 0 AND isfinite((cse) / (sh)) THEN (cse) / (sh) END)) THEN (close) / (CASE WHEN (sh) <> 0 AND isfinite((cse) / (sh)) THEN (cse) / (sh) END) END AS pb_ratio, market_cap,
       enterprise_value, CASE WHEN (ebitda) <> 0 AND isfinite((enterprise_value) / (ebitda)) THEN (enterprise_value) / (ebitda) END AS ev_ebitda,
       CASE WHEN (close) <> 0 AND isfinite((CASE WHEN (das) <> 0 AND isfinite((fcf) / (das)) THEN (fcf) / (das) END) / (close)) THEN (CASE WHEN (das) <> 0 AND isfinite((fcf) / (das)) THEN (fcf) / (das) END) / (close) END AS fcf_yield, CASE WHEN (market_cap) <> 0 AND isfinite((fcf) / (market_cap)) THEN (fcf) / (market_cap) END AS fcf_yield_market_cap,
       CASE WHEN (pe_ratio) <> 0 AND isfinite((1.0) / (pe_ratio)) THEN (1.0) / (pe_ratio) END AS earnings_yield
FROM v2
