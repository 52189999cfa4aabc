"""Financial statements: curation of landed line items and the annual wide view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null, snake_case

# The line items the ratio and score formulas read, per statement, in the
# order the annual wide table lays them out.
INCOME_ITEMS = [
    "Total Revenue", "Gross Profit", "Operating Income", "EBIT", "EBITDA",
    "Pretax Income", "Tax Provision", "Net Income", "Interest Expense",
    "Diluted Average Shares", "Selling And Marketing Expense",
    "General And Administrative Expense", "Research And Development",
    "Other Operating Expenses", "Depreciation And Amortization In Income Statement",
]
BALANCE_ITEMS = [
    "Total Assets", "Current Assets", "Current Liabilities", "Inventory",
    "Cash And Cash Equivalents", "Total Debt", "Long Term Debt",
    "Total Liabilities Net Minority Interest", "Common Stock Equity",
    "Stockholders Equity", "Retained Earnings", "Share Issued", "Ordinary Shares Number",
]
CASHFLOW_ITEMS = ["Operating Cash Flow", "Free Cash Flow", "Capital Expenditure"]

FORMULA_ITEMS = ([("income_stmt", i) for i in INCOME_ITEMS]
                 + [("balance_sheet", i) for i in BALANCE_ITEMS]
                 + [("cashflow", i) for i in CASHFLOW_ITEMS])

# period_end as sent: a date, optionally with a midnight time suffix.
PERIOD_END_PATTERN = r"^\d{4}-\d{2}-\d{2}(T00:00:00\.000)?$"

CURATED_KEY = ["ticker", "statement", "frequency", "period_end", "item"]


def item_key(statement: str, item: str) -> str:
    """Key of a line item in a statement-values map: 'statement:item'."""
    return f"{statement}:{item}"


def parse_period_end(raw) -> F.Column:
    return F.when(raw.rlike(PERIOD_END_PATTERN),
                  F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd"))


def with_parsed_period(landed: DataFrame) -> DataFrame:
    return (landed
            .withColumn("period_date", parse_period_end(F.col("period_end")))
            .withColumn("value", nan_to_null("value")))


def stated_periods(landed: DataFrame) -> DataFrame:
    """``ticker``, ``frequency`` and ``period_end`` of every curated statement
    value, repeats included, without curating any."""
    parsed = with_parsed_period(landed).where(F.col("period_date").isNotNull())
    return parsed.select("ticker", "frequency", F.col("period_date").alias("period_end"))


def statement_quarantine(landed: DataFrame) -> DataFrame:
    """Landed rows whose period end does not parse."""
    return (with_parsed_period(landed)
            .where(F.col("period_date").isNull())
            .drop("period_date")
            .withColumn("reject_reason", F.lit("unparseable_period_end")))


def curate_statements(landed: DataFrame) -> DataFrame:
    """One value per (ticker, statement, frequency, period_end, item).

    The value is the latest non-null one (fetched_at, then fetch_id, then the
    value itself as a final tie-break); ``n_fetches`` counts distinct fetches
    of the key. One shuffle on the key with partial aggregation.
    """
    parsed = with_parsed_period(landed).where(F.col("period_date").isNotNull())
    order = F.when(F.col("value").isNotNull(),
                   F.struct("fetched_at", "fetch_id", "value"))
    return (parsed
            .groupBy("ticker", "statement", "frequency", F.col("period_date").alias("period_end"), "item")
            .agg(F.max_by("value", order).alias("value"),
                 F.count_distinct("fetch_id").alias("n_fetches")))


def wide_columns() -> list[str]:
    return [snake_case(i) for _, i in FORMULA_ITEMS]


def annual_wide(curated: DataFrame) -> DataFrame:
    """One row per (ticker, annual period_end) with the formula items as columns.

    An explicit conditional aggregation (no pivot discovery job); a period
    appears as soon as any annual line item exists for it.
    """
    annual = curated.where(F.col("frequency") == "annual")
    aggs = [F.max(F.when((F.col("statement") == s) & (F.col("item") == i), F.col("value"))).alias(snake_case(i))
            for s, i in FORMULA_ITEMS]
    return annual.groupBy("ticker", "period_end").agg(*aggs)
