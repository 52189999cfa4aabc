"""Jobs that set companies side by side: insider flow, growth between annual
statements, trailing-year results, valuation in main currency units, earnings
reactions, a chosen universe's bars and checks of vendor values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import safe_divide
from ..operators import fundamentals as fu
from ..operators import indicators as ind
from ..operators import insider as ins_ops
from ..operators import statements as st_ops
from ..operators import timeline
from ..operators.bars import bars_for_universe
from ..operators.encoding import encode, fit_encoder
from ..operators.versions import bars_with_known_values, statement_versions
from ..session import EXCHANGE_ZONE, cut_lineage, prepare, table_dir
from ..sources import landing
from ..sources.sinks import overwrite_table
from .fundamentals import annual_periods, bars_with_values
from .panel import clean_trades, curated_statements, daily_bars, net_insider_transactions
from .scrape import extract_index_tickers_job, map_vendor_labels_job
from .snapshots import earnings_dates_history_job

#: Columns of the trailing-year results and the line items that they add up.
QUARTERLY_ITEMS = {
    "total_revenue": ("income_stmt", "Total Revenue"),
    "gross_profit": ("income_stmt", "Gross Profit"),
    "operating_income": ("income_stmt", "Operating Income"),
    "ebitda": ("income_stmt", "EBITDA"),
    "net_income": ("income_stmt", "Net Income"),
    "operating_cash_flow": ("cashflow", "Operating Cash Flow"),
    "free_cash_flow": ("cashflow", "Free Cash Flow"),
    "capital_expenditure": ("cashflow", "Capital Expenditure"),
}
MARKET_CLOSE = 16 * 60 + 30  # minutes after midnight, exchange time


def insider_net_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Shares bought less shares sold per company and trade day, next to the unsigned totals."""
    return ins_ops.net_flow(clean_trades(spark, root))


def statement_growth(wide: DataFrame) -> DataFrame:
    """Growth of revenue and net income over the annual period that ended about
    a year (350 to 380 days) before; NULL where there is none."""
    year_before = Window.partitionBy("ticker").orderBy(F.unix_date("period_end")).rangeBetween(-380, -350)
    prior = wide.withColumn("prior", F.last(F.struct("period_end", "total_revenue", "net_income")).over(year_before))
    return prior.select(
        "ticker", "period_end", F.col("prior.period_end").alias("prior_period_end"),
        (safe_divide("total_revenue", "prior.total_revenue") - 1).alias("revenue_yoy_growth"),
        (safe_divide("net_income", "prior.net_income") - 1).alias("net_income_yoy_growth"))


def statement_period_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """True year-over-year growth, from one annual statement to the next."""
    return statement_growth(annual_periods(spark, root))


def trailing_f_score_job(spark: SparkSession, root: str) -> DataFrame:
    """The F-score per bar without look-ahead: debt is compared with the previous bar."""
    out = fu.piotroski(bars_with_values(spark, root), leverage_mode="trailing")
    return out.select("ticker", "date", *fu.F_SCORE_FLAGS, "f_score")


def trailing_year(curated: DataFrame) -> DataFrame:
    """Sums over four quarters in a row that make up one year; NULL where one of the four values is missing."""
    quarters = curated.where(F.col("frequency") == "quarterly").groupBy("ticker", "period_end").agg(*[
        F.max(F.when((F.col("statement") == s) & (F.col("item") == i), F.col("value"))).alias(name)
        for name, (s, i) in QUARTERLY_ITEMS.items()])
    in_order = Window.partitionBy("ticker").orderBy("period_end")
    four = in_order.rowsBetween(-3, 0)
    sums = [F.when(F.count(c).over(four) == 4, F.sum(c).over(four)).alias(c) for c in QUARTERLY_ITEMS]
    out = quarters.select("ticker", "period_end", F.lag("period_end", 3).over(in_order).alias("first_period_end"), *sums)
    return out.where(F.datediff("period_end", "first_period_end").between(260, 290))


def trailing_year_results_job(spark: SparkSession, root: str) -> DataFrame:
    """The last four quarters' results added up, fresher than the last annual statement."""
    return trailing_year(curated_statements(spark, root))


def main_unit_price(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """``bars`` with ``price``: the close in pounds where it is quoted in pence
    (currency ``GBp``), as it is for other currencies, NULL for unlisted tickers."""
    currencies = listings.groupBy("ticker").agg(F.max("currency").alias("_currency"), F.lit(True).alias("_listed"))
    price = F.when(F.col("_currency") == "GBp", F.col("close") / 100).otherwise(F.col("close"))
    return bars.join(currencies, "ticker", "left").withColumn("price", F.when(F.col("_listed"), price)).drop("_currency", "_listed")


def valuation_in_main_units_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily valuation ratios with prices and statement values in one currency unit."""
    df = main_unit_price(bars_with_values(spark, root, "close"), landing.read_listings(spark, root))
    cols = fu.valuation(fu.map_getter, F.col("price"))
    return df.select("ticker", "date", "price", *[c.alias(n) for n, c in cols.items()])


def universe_bars_job(spark: SparkSession, root: str, as_of: str = "2023-12-30", days: int = 730) -> DataFrame:
    """Daily bars, over the ``days`` days before ``as_of``, of the companies on
    the index pages. Companies without such bars are listed in the table
    ``universe_without_bars``."""
    universe = cut_lineage(extract_index_tickers_job(spark, root).select("ticker").distinct())
    found = cut_lineage(bars_for_universe(daily_bars(spark, root), universe, as_of, days).select(
        "ticker", "date", "open", "high", "low", "close", "volume", "dividends"))
    overwrite_table(universe.join(found, "ticker", "left_anti"), table_dir(spark, root, "universe_without_bars"))
    return found


def reconcile(vendor: DataFrame, pages: DataFrame, curated: DataFrame) -> DataFrame:
    """Mapped vendor values next to the annual statement value of the same company, year and item."""
    latest = F.struct("fetched_at", "page_id")
    vendor = (vendor.where(F.col("canonical_value").isNotNull()).join(pages.select("page_id", "fetched_at"), "page_id")
              .groupBy("ticker", "label", "year").agg(F.max_by(F.struct("statement", "item", "canonical_value"), latest).alias("v"))
              .select("ticker", "label", "year", "v.statement", "v.item", F.col("v.canonical_value").alias("vendor_value")))
    known = yearly_annual_values(curated)
    difference = safe_divide(F.col("vendor_value") - F.col("statement_value"), F.abs("statement_value"))
    return vendor.join(known, ["ticker", "year", "statement", "item"]).select(
        "ticker", "label", "year", "statement", "item", "vendor_value", "statement_value", difference.alias("relative_difference"))


def reconcile_vendor_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """How far vendor values lie from the statements: shows wrong label mappings, signs and units."""
    return reconcile(map_vendor_labels_job(spark, root), landing.read_vendor_pages(spark, root), curated_statements(spark, root))


def reactions(announced: DataFrame, bars: DataFrame) -> DataFrame:
    """Each announcement (``ticker``, ``announced_at``, ``surprise_pct``) with the
    return of the first bar that could react to it, and of the five bars after.

    One timeline per ticker, from the latest day back: an announcement takes
    the bar last seen, which is the first one on or after its day.
    """
    local = F.from_utc_timestamp("announced_at", EXCHANGE_ZONE)
    after_close = F.hour(local) * 60 + F.minute(local) >= MARKET_CLOSE
    events = announced.select("ticker", F.date_add(F.to_date(local), after_close.cast("int")).alias("date"), F.lit(1).alias("side"),
                              F.struct("announced_at", "surprise_pct").alias("event"))
    w = ind.by_ticker()
    moves = bars.select(
        "ticker", "date", F.lit(0).alias("side"),
        F.struct(F.lag("date").over(w).alias("base_date"), F.col("date").alias("reaction_date"),
                 (safe_divide("close", F.lag("close").over(w)) - 1).alias("reaction_return"),
                 (safe_divide(F.lead("close", 5).over(w), "close") - 1).alias("later_return")).alias("bar"))
    back = (Window.partitionBy("ticker").orderBy(F.col("date").desc(), "side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = moves.unionByName(events, allowMissingColumns=True).withColumn("bar", F.last("bar", ignorenulls=True).over(back))
    known = F.when(F.col("bar.base_date").isNotNull(), F.col("bar"))
    return seen.where("side = 1").withColumn("bar", known).select("ticker", "event.*", "bar.*")


def earnings_reaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Share-price moves on and after earnings announcements, next to the surprise."""
    reported = earnings_dates_history_job(spark, root).where("reported")
    return reactions(reported, daily_bars(spark, root).select("ticker", "date", "close"))


def compare_companies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every listed company on price, valuation, health, growth and insider
    trading, as of its latest bar. Without bars all but the listing is NULL."""
    listings, curated = landing.read_listings(spark, root), curated_statements(spark, root)
    bars = ind.trailing_returns(ind.rsi(daily_bars(spark, root).select("ticker", "date", "close")), lags=(20,))
    # only the latest bars meet the statement values; the earlier ones say which periods those carry
    bars = bars.withColumn("_latest", F.lead("date").over(ind.by_ticker()).isNull())
    latest = main_unit_price(timeline.bars_with_statements(bars, curated).where("_latest"), listings)
    value = fu.valuation(fu.map_getter, F.col("price"))
    latest = cut_lineage(latest.select("ticker", "date", "close", "rsi", "return_lag_20", "price", *[
        value[c].alias(c) for c in ("market_cap", "pe_ratio", "pb_ratio", "ev_ebitda")], "period_end"))

    wide, g = st_ops.annual_wide(curated), fu.wide_getter
    ratios = fu.liquidity(g) | fu.leverage(g) | fu.returns(g) | fu.altman_z(g)
    health = wide.select("ticker", "period_end", *[
        ratios[c].alias(c) for c in ("current_ratio", "debt_equity_ratio", "roe", "altman_z_score")])
    growth = statement_growth(wide).select("ticker", "period_end", "revenue_yoy_growth")

    flow = ins_ops.net_flow(clean_trades(spark, root)).join(latest.select("ticker", "date"), "ticker")
    recent = (flow.where((F.col("trade_date") > F.add_months("date", -6)) & (F.col("trade_date") <= F.col("date")))
              .groupBy("ticker").agg(F.sum("net_shares").alias("_net")))
    joined = (latest.join(health, ["ticker", "period_end"], "left").join(growth, ["ticker", "period_end"], "left")
              .join(recent, "ticker", "left").withColumn("net_insider_shares_6m", F.coalesce("_net", F.lit(0)).cast("bigint")))
    return listings.select("ticker", "company_name", "market", "sector").join(joined, "ticker", "left").select(
        "ticker", "company_name", "market", "sector", "date", "close", "rsi", "return_lag_20", "price", "market_cap", "pe_ratio",
        "pb_ratio", "ev_ebitda", "period_end", "current_ratio", "debt_equity_ratio", "roe", "altman_z_score", "revenue_yoy_growth",
        "net_insider_shares_6m")


def net_insider_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether insiders last bought or sold on balance, per bar, and how that changed."""
    return net_insider_transactions(daily_bars(spark, root), insider_net_flow_job(spark, root))


def statement_value_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each statement value with the time it became known."""
    prepare(spark)
    return statement_versions(landing.read_statement_items(spark, root))


def bars_with_known_statement_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with the statement values that were known on their date."""
    return bars_with_known_values(daily_bars(spark, root), statement_value_versions_job(spark, root))


def yearly_annual_values(curated: DataFrame) -> DataFrame:
    """Annual statement values per company, calendar year and line item; of several periods in a year the latest counts."""
    return (curated.where((F.col("frequency") == "annual") & F.col("value").isNotNull())
            .groupBy("ticker", F.year("period_end").alias("year"), "statement", "item")
            .agg(F.max_by("value", "period_end").alias("statement_value")))


def yearly_history(curated: DataFrame, vendor: DataFrame, pages: DataFrame) -> DataFrame:
    """The annual values of both vendors as one history; where both have one, that of the statements counts."""
    key = ["ticker", "year", "statement", "item"]
    mapped = vendor.where(F.col("item").isNotNull() & F.col("statement").isNotNull() & F.col("canonical_value").isNotNull())
    per_page = mapped.groupBy(*key, "page_id").agg(F.min_by("canonical_value", "label").alias("v")).join(pages.select("page_id", "fetched_at"), "page_id")
    scraped = per_page.groupBy(*key).agg(F.max_by("v", F.struct("fetched_at", "page_id")).alias("page_value"))
    both = yearly_annual_values(curated).join(scraped, key, "full")
    return both.select(*key, F.coalesce("statement_value", "page_value").alias("value"),
                       F.when(F.col("statement_value").isNotNull(), "statements").otherwise("pages").alias("source"))


def yearly_statement_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual values per company and line item, from statements and, for earlier years, vendor pages."""
    return yearly_history(curated_statements(spark, root), map_vendor_labels_job(spark, root), landing.read_vendor_pages(spark, root))


LISTING_COLUMNS = ["market", "sector", "currency"]


def encode_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """An indicator vector of market, sector and currency per listing; the encoder
    is stored as the table ``listing_encoder``, for listings that arrive later."""
    listings = landing.read_listings(spark, root)
    learnt = fit_encoder(listings, LISTING_COLUMNS)
    path = overwrite_table(learnt, table_dir(spark, root, "listing_encoder"))
    return encode(listings, spark.read.schema(learnt.schema).parquet(path), LISTING_COLUMNS).select("ticker", "size", "positions")
