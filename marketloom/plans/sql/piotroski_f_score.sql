-- Eight-signal F-score per bar (leverage compared with the next bar).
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
           max(value) FILTER (WHERE k = 'cashflow:Operating Cash Flow') AS ocf,
           max(value) FILTER (WHERE k = 'balance_sheet:Long Term Debt') AS ltd,
           max(value) FILTER (WHERE k = 'balance_sheet:Ordinary Shares Number') AS osn,
           max(value) FILTER (WHERE k = 'balance_sheet:Current Assets') AS ca,
           max(value) FILTER (WHERE k = 'balance_sheet:Current Liabilities') AS cl,
           max(value) FILTER (WHERE k = 'income_stmt:Gross Profit') AS gp,
           max(value) FILTER (WHERE k = 'income_stmt:Total Revenue') AS rev,
           max(value) FILTER (WHERE k = 'balance_sheet:Total Assets') AS ta
    FROM carried GROUP BY ALL
), bar_values AS (
    SELECT m.ticker, m.date, i.* EXCLUDE (ticker, period_end)
    FROM matched m LEFT JOIN item_cols i USING (ticker, period_end)
), v AS (
    SELECT ticker, date, ni, ocf, ltd, osn, CASE WHEN (cl) <> 0 AND isfinite((ca) / (cl)) THEN (ca) / (cl) END AS cr, CASE WHEN (rev) <> 0 AND isfinite((gp) / (rev)) THEN (gp) / (rev) END AS gm, CASE WHEN (ta) <> 0 AND isfinite((rev) / (ta)) THEN (rev) / (ta) END AS turnover
    FROM bar_values
), d AS (
    SELECT *, ltd - lead(ltd) OVER w AS ltd_next, cr - lag(cr) OVER w AS dcr, osn - lag(osn) OVER w AS dsh,
           gm - lag(gm) OVER w AS dgm, turnover - lag(turnover) OVER w AS dat
    FROM v WINDOW w AS (PARTITION BY ticker ORDER BY date)
), f AS (
    SELECT ticker, date,
           CAST(CASE WHEN (ni > 0) IS NULL THEN 0 WHEN ni > 0 THEN 1 ELSE 0 END AS INTEGER) AS f_roa, CAST(CASE WHEN (ocf > 0) IS NULL THEN 0 WHEN ocf > 0 THEN 1 ELSE 0 END AS INTEGER) AS f_cfo, CAST(CASE WHEN (ocf > ni) IS NULL THEN 0 WHEN ocf > ni THEN 1 ELSE 0 END AS INTEGER) AS f_accrual,
           CAST(CASE WHEN (ltd_next <= 0) IS NULL THEN 1 WHEN ltd_next <= 0 THEN 1 ELSE 0 END AS INTEGER) AS f_leverage, CAST(CASE WHEN (dcr > 0) IS NULL THEN 0 WHEN dcr > 0 THEN 1 ELSE 0 END AS INTEGER) AS f_liquidity,
           CAST(CASE WHEN (dsh <= 0) IS NULL THEN 1 WHEN dsh <= 0 THEN 1 ELSE 0 END AS INTEGER) AS f_equity, CAST(CASE WHEN (dgm > 0) IS NULL THEN 0 WHEN dgm > 0 THEN 1 ELSE 0 END AS INTEGER) AS f_margin, CAST(CASE WHEN (dat > 0) IS NULL THEN 0 WHEN dat > 0 THEN 1 ELSE 0 END AS INTEGER) AS f_turnover
    FROM d
)
SELECT *, CAST(f_roa + f_cfo + f_accrual + f_leverage + f_liquidity + f_equity + f_margin + f_turnover AS INTEGER) AS f_score
FROM f
