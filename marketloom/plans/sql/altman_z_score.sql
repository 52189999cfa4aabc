-- Altman Z-score with book equity per annual period.
WITH parsed AS (
    SELECT ticker, statement, frequency, item,
           CASE WHEN regexp_full_match(period_end, '\d{4}-\d{2}-\d{2}(T00:00:00\.000)?')
                THEN CAST(try_strptime(substr(period_end, 1, 10), '%Y-%m-%d') AS DATE) END AS period_end,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetch_id, fetched_at
    FROM statement_items
), keyed AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker, statement, frequency, period_end, item
                              ORDER BY (value IS NOT NULL) DESC, fetched_at DESC, fetch_id DESC, value DESC) AS rn,
           count(DISTINCT fetch_id) OVER (PARTITION BY ticker, statement, frequency, period_end, item) AS n_fetches
    FROM parsed WHERE period_end IS NOT NULL
), curated AS (
    SELECT ticker, statement, frequency, period_end, item, value FROM keyed WHERE rn = 1
), wide AS (
    SELECT ticker, period_end,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Total Revenue') AS total_revenue,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Gross Profit') AS gross_profit,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Operating Income') AS operating_income,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'EBIT') AS ebit,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'EBITDA') AS ebitda,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Pretax Income') AS pretax_income,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Tax Provision') AS tax_provision,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Net Income') AS net_income,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Interest Expense') AS interest_expense,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Diluted Average Shares') AS diluted_average_shares,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Selling And Marketing Expense') AS selling_and_marketing_expense,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'General And Administrative Expense') AS general_and_administrative_expense,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Research And Development') AS research_and_development,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Other Operating Expenses') AS other_operating_expenses,
           max(value) FILTER (WHERE statement = 'income_stmt' AND item = 'Depreciation And Amortization In Income Statement') AS depreciation_and_amortization_in_income_statement,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Total Assets') AS total_assets,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Current Assets') AS current_assets,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Current Liabilities') AS current_liabilities,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Inventory') AS inventory,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Cash And Cash Equivalents') AS cash_and_cash_equivalents,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Total Debt') AS total_debt,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Long Term Debt') AS long_term_debt,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Total Liabilities Net Minority Interest') AS total_liabilities_net_minority_interest,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Common Stock Equity') AS common_stock_equity,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Stockholders Equity') AS stockholders_equity,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Retained Earnings') AS retained_earnings,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Share Issued') AS share_issued,
           max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Ordinary Shares Number') AS ordinary_shares_number,
           max(value) FILTER (WHERE statement = 'cashflow' AND item = 'Operating Cash Flow') AS operating_cash_flow,
           max(value) FILTER (WHERE statement = 'cashflow' AND item = 'Free Cash Flow') AS free_cash_flow,
           max(value) FILTER (WHERE statement = 'cashflow' AND item = 'Capital Expenditure') AS capital_expenditure
    FROM curated WHERE frequency = 'annual'
    GROUP BY ticker, period_end
)
SELECT ticker, period_end, CASE WHEN isfinite(z) THEN z END AS altman_z_score FROM (SELECT ticker, period_end, (CASE WHEN (total_assets) <> 0 AND isfinite((1.2 * (current_assets - current_liabilities) + 1.4 * retained_earnings + 3.3 * ebit + total_revenue) / (total_assets)) THEN (1.2 * (current_assets - current_liabilities) + 1.4 * retained_earnings + 3.3 * ebit + total_revenue) / (total_assets) END) + 0.6 * (CASE WHEN (total_liabilities_net_minority_interest) <> 0 AND isfinite((common_stock_equity) / (total_liabilities_net_minority_interest)) THEN (common_stock_equity) / (total_liabilities_net_minority_interest) END) AS z FROM wide)
