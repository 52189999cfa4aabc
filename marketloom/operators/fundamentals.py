"""Fundamental ratios, per-share values, growth rates and health scores.

Formulas are written once against an item accessor, so they apply both to the
annual wide table (one column per item) and to the daily panel (a
statement-values map per bar): training and scoring share one definition.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import finite_or_null, safe_divide, snake_case
from .statements import item_key

Getter = Callable[[str, str], Column]


def wide_getter(statement: str, item: str) -> Column:
    return F.col(snake_case(item))


def map_getter(statement: str, item: str) -> Column:
    return F.col("statement_values").getItem(item_key(statement, item))


def _diff(a: Column, b: Column) -> Column:
    return finite_or_null(a - b)


def per_share(g: Getter) -> dict[str, Column]:
    shares = g("balance_sheet", "Share Issued")
    diluted = g("income_stmt", "Diluted Average Shares")
    return {
        "eps": safe_divide(g("income_stmt", "Net Income"), shares),
        "book_value_per_share": safe_divide(g("balance_sheet", "Common Stock Equity"), shares),
        "fcf_per_share": safe_divide(g("cashflow", "Free Cash Flow"), diluted),
        "ocf_per_share": safe_divide(g("cashflow", "Operating Cash Flow"), diluted),
        "book_value_per_share_calculated": safe_divide(g("balance_sheet", "Stockholders Equity"), diluted),
    }


def margins(g: Getter) -> dict[str, Column]:
    revenue = g("income_stmt", "Total Revenue")
    return {
        "gross_margin": safe_divide(g("income_stmt", "Gross Profit"), revenue),
        "operating_margin": safe_divide(g("income_stmt", "Operating Income"), revenue),
        "net_profit_margin": safe_divide(g("income_stmt", "Net Income"), revenue),
        "ebitda_margin": safe_divide(g("income_stmt", "EBITDA"), revenue),
        "effective_tax_rate": safe_divide(g("income_stmt", "Tax Provision"), g("income_stmt", "Pretax Income")),
    }


def liquidity(g: Getter) -> dict[str, Column]:
    ca = g("balance_sheet", "Current Assets")
    cl = g("balance_sheet", "Current Liabilities")
    return {
        "current_ratio": safe_divide(ca, cl),
        "quick_ratio": safe_divide(_diff(ca, g("balance_sheet", "Inventory")), cl),
        "working_capital": _diff(ca, cl),
    }


def leverage(g: Getter) -> dict[str, Column]:
    debt = g("balance_sheet", "Total Debt")
    return {
        "debt_equity_ratio": safe_divide(debt, g("balance_sheet", "Common Stock Equity")),
        "debt_to_equity_calculated": safe_divide(debt, g("balance_sheet", "Stockholders Equity")),
        "interest_coverage_ratio": safe_divide(g("income_stmt", "EBIT"), g("income_stmt", "Interest Expense")),
        "net_debt": _diff(debt, g("balance_sheet", "Cash And Cash Equivalents")),
    }


def returns(g: Getter) -> dict[str, Column]:
    ni = g("income_stmt", "Net Income")
    assets = g("balance_sheet", "Total Assets")
    return {
        "roe": safe_divide(ni, g("balance_sheet", "Common Stock Equity")),
        "roe_calculated": safe_divide(ni, g("balance_sheet", "Stockholders Equity")),
        "roa": safe_divide(ni, assets),
        "asset_turnover_ratio": safe_divide(g("income_stmt", "Total Revenue"), assets),
    }


def cash_flow(g: Getter) -> dict[str, Column]:
    return {
        "cash_conversion_ratio": safe_divide(g("cashflow", "Operating Cash Flow"), g("income_stmt", "Net Income")),
        "capex_to_sales_ratio": safe_divide(g("cashflow", "Capital Expenditure"), g("income_stmt", "Total Revenue")),
    }


def expense_totals(g: Getter) -> dict[str, Column]:
    """Missing expense lines count as 0, so the totals are never NULL."""
    def z(i: str) -> Column:
        return F.coalesce(g("income_stmt", i), F.lit(0.0))
    opex = z("Selling And Marketing Expense") + z("General And Administrative Expense")
    total = (opex + z("Research And Development") + z("Other Operating Expenses")
             + z("Depreciation And Amortization In Income Statement"))
    return {"operating_expenses": opex, "total_operating_expenses": total}


def altman_z(g: Getter) -> dict[str, Column]:
    """Altman Z with book equity in place of market value; any missing input,
    zero divisor or non-finite result gives NULL."""
    wc = _diff(g("balance_sheet", "Current Assets"), g("balance_sheet", "Current Liabilities"))
    assets = g("balance_sheet", "Total Assets")
    numerator = (F.lit(1.2) * wc + F.lit(1.4) * g("balance_sheet", "Retained Earnings")
                 + F.lit(3.3) * g("income_stmt", "EBIT") + g("income_stmt", "Total Revenue"))
    z = (safe_divide(numerator, assets)
         + F.lit(0.6) * safe_divide(g("balance_sheet", "Common Stock Equity"),
                                    g("balance_sheet", "Total Liabilities Net Minority Interest")))
    return {"altman_z_score": finite_or_null(z)}


def valuation(g: Getter, close: Column | None = None, price_scale: float = 1.0) -> dict[str, Column]:
    """Daily valuation ratios from a bar's close and its statement values.

    By default units are as stored (prices in the listing currency, e.g. pence,
    against statements in the reporting currency); ``price_scale`` converts the
    close first (0.01 turns pence into pounds).
    """
    close = F.col("close") if close is None else close
    if price_scale != 1.0:
        close = close * F.lit(price_scale)
    shares = g("balance_sheet", "Share Issued")
    eps = safe_divide(g("income_stmt", "Net Income"), shares)
    pe = safe_divide(close, eps)
    market_cap = finite_or_null(close * shares)
    ev = finite_or_null(market_cap + g("balance_sheet", "Total Debt") - g("balance_sheet", "Cash And Cash Equivalents"))
    fcf = g("cashflow", "Free Cash Flow")
    return {
        "eps": eps,
        "pe_ratio": pe,
        "pb_ratio": safe_divide(close, safe_divide(g("balance_sheet", "Common Stock Equity"), shares)),
        "market_cap": market_cap,
        "enterprise_value": ev,
        "ev_ebitda": safe_divide(ev, g("income_stmt", "EBITDA")),
        "fcf_yield": safe_divide(safe_divide(fcf, g("income_stmt", "Diluted Average Shares")), close),
        "fcf_yield_market_cap": safe_divide(fcf, market_cap),
        "earnings_yield": safe_divide(F.lit(1.0), pe),
    }


def dividend(g: Getter) -> dict[str, Column]:
    payout = safe_divide(F.col("dividends"), g("income_stmt", "Net Income"))
    return {
        "dividend_yield": safe_divide(F.col("dividends"), F.col("close")),
        "payout_ratio": payout,
        "retention_ratio": F.lit(1.0) - payout,
    }


# --- growth and scores over each ticker's bars ------------------------------

def _w() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def sticky_growth(df: DataFrame, value: Column, name: str = "revenue_growth_rate") -> DataFrame:
    """Change over the latest earlier non-null value; a zero change repeats the
    latest earlier non-zero change (0 if none yet); missing stays missing."""
    before = _w().rowsBetween(Window.unboundedPreceding, -1)
    step = df.withColumn("_r", value)
    step = step.withColumn("_g", F.when(F.col("_r").isNotNull(),
                                        safe_divide(F.col("_r"), F.last("_r", ignorenulls=True).over(before)) - 1))
    prior_nonzero = F.last(F.when(F.col("_g") != 0, F.col("_g")), ignorenulls=True).over(before)
    rate = F.when(F.col("_g").isNull(), F.lit(None).cast("double")) \
        .when(F.col("_g") != 0, F.col("_g")) \
        .otherwise(F.coalesce(prior_nonzero, F.lit(0.0)))
    return step.withColumn(name, rate).drop("_r", "_g")


def period_growth(df: DataFrame, values: dict[str, Column], periods: int = 4) -> DataFrame:
    """x / x ``periods`` rows earlier - 1, per ticker (row offsets, not years)."""
    step = df.withColumns({f"_pg_{n}": c for n, c in values.items()})
    out = step.withColumns({n: safe_divide(F.col(f"_pg_{n}"), F.lag(f"_pg_{n}", periods).over(_w())) - 1
                            for n in values})
    return out.drop(*[f"_pg_{n}" for n in values])


F_SCORE_FLAGS = ["f_roa", "f_cfo", "f_accrual", "f_leverage", "f_liquidity", "f_equity",
                 "f_margin", "f_turnover"]


def piotroski(df: DataFrame, g: Getter = map_getter, shares_item: str = "Ordinary Shares Number",
              leverage_mode: str = "forward") -> DataFrame:
    """Eight-signal F-score per bar.

    ``leverage_mode='forward'`` compares long-term debt with the next bar's
    (debt that is about to rise scores 0); ``'trailing'`` uses the previous bar.
    A missing operand scores 0, except for the leverage and equity flags,
    which score 1.
    """
    w = _w()
    step = df.withColumns({
        "_ni": g("income_stmt", "Net Income"),
        "_ocf": g("cashflow", "Operating Cash Flow"),
        "_ltd": g("balance_sheet", "Long Term Debt"),
        "_sh": g("balance_sheet", shares_item),
        "_cr": safe_divide(g("balance_sheet", "Current Assets"), g("balance_sheet", "Current Liabilities")),
        "_gm": safe_divide(g("income_stmt", "Gross Profit"), g("income_stmt", "Total Revenue")),
        "_at": safe_divide(g("income_stmt", "Total Revenue"), g("balance_sheet", "Total Assets")),
    })

    def flag(cond: Column, default: int) -> Column:
        return F.when(cond.isNull(), F.lit(default)).when(cond, F.lit(1)).otherwise(F.lit(0))

    def d(c: str) -> Column:
        return F.col(c) - F.lag(c).over(w)

    if leverage_mode == "forward":
        lev = F.col("_ltd") - F.lead("_ltd").over(w) <= 0
    else:
        lev = d("_ltd") <= 0
    flags = {
        "f_roa": flag(F.col("_ni") > 0, 0),
        "f_cfo": flag(F.col("_ocf") > 0, 0),
        "f_accrual": flag(F.col("_ocf") > F.col("_ni"), 0),
        "f_leverage": flag(lev, 1),
        "f_liquidity": flag(d("_cr") > 0, 0),
        "f_equity": flag(d("_sh") <= 0, 1),
        "f_margin": flag(d("_gm") > 0, 0),
        "f_turnover": flag(d("_at") > 0, 0),
    }
    step = step.withColumns(flags)
    total = None
    for f in F_SCORE_FLAGS:
        total = F.col(f) if total is None else total + F.col(f)
    return step.withColumn("f_score", total).drop("_ni", "_ocf", "_ltd", "_sh", "_cr", "_gm", "_at")
