-- Presence, counts and source coverage of the formula line items on the panel.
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
), formula_items(statement, item) AS (
    VALUES
        ('income_stmt', 'Total Revenue'),
        ('income_stmt', 'Gross Profit'),
        ('income_stmt', 'Operating Income'),
        ('income_stmt', 'EBIT'),
        ('income_stmt', 'EBITDA'),
        ('income_stmt', 'Pretax Income'),
        ('income_stmt', 'Tax Provision'),
        ('income_stmt', 'Net Income'),
        ('income_stmt', 'Interest Expense'),
        ('income_stmt', 'Diluted Average Shares'),
        ('income_stmt', 'Selling And Marketing Expense'),
        ('income_stmt', 'General And Administrative Expense'),
        ('income_stmt', 'Research And Development'),
        ('income_stmt', 'Other Operating Expenses'),
        ('income_stmt', 'Depreciation And Amortization In Income Statement'),
        ('balance_sheet', 'Total Assets'),
        ('balance_sheet', 'Current Assets'),
        ('balance_sheet', 'Current Liabilities'),
        ('balance_sheet', 'Inventory'),
        ('balance_sheet', 'Cash And Cash Equivalents'),
        ('balance_sheet', 'Total Debt'),
        ('balance_sheet', 'Long Term Debt'),
        ('balance_sheet', 'Total Liabilities Net Minority Interest'),
        ('balance_sheet', 'Common Stock Equity'),
        ('balance_sheet', 'Stockholders Equity'),
        ('balance_sheet', 'Retained Earnings'),
        ('balance_sheet', 'Share Issued'),
        ('balance_sheet', 'Ordinary Shares Number'),
        ('cashflow', 'Operating Cash Flow'),
        ('cashflow', 'Free Cash Flow'),
        ('cashflow', 'Capital Expenditure')
), bar_values AS (
    SELECT c.k, c.value FROM matched m JOIN carried c USING (ticker, period_end)
), per_key AS (
    SELECT k, count(*) AS n_non_null, count(DISTINCT value) AS n_distinct FROM bar_values GROUP BY k
), source_keys AS (
    SELECT DISTINCT statement || ':' || item AS k FROM curated WHERE value IS NOT NULL
), n AS (
    SELECT count(*) AS n_rows FROM daily_bars
)
SELECT f.statement, f.item, coalesce(p.n_non_null, 0) > 0 AS present, coalesce(p.n_non_null, 0) = 0 AS all_missing,
       CAST(coalesce(p.n_non_null, 0) AS BIGINT) AS n_non_null,
       CAST(n.n_rows - coalesce(p.n_non_null, 0) AS BIGINT) AS n_missing,
       CAST(coalesce(p.n_distinct, 0) AS BIGINT) AS n_distinct,
       s.k IS NOT NULL AS in_source
FROM formula_items f CROSS JOIN n
LEFT JOIN per_key p ON p.k = f.statement || ':' || f.item
LEFT JOIN source_keys s ON s.k = f.statement || ':' || f.item
