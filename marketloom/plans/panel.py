"""The daily bars, curated statements and the daily feature panel.

Each public ``*_job`` function takes ``(spark, root)`` — ``root`` being the
folder of landing tables — and returns a DataFrame. Jobs that maintain a table
write it under the session's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as bars_ops
from ..operators import indicators as ind
from ..operators import insider as ins_ops
from ..operators import statements as st_ops
from ..operators import timeline
from ..session import cut_lineage, prepare, shared_dir, table_dir
from ..sources import landing
from ..sources.sinks import read_table

PANEL_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume", "dividends", "statement_values",
    "sma_50", "sma_200", "rsi", "return_lag_1", "return_lag_5", "return_lag_10", "return_lag_20",
    "target", "insider_shares", "insider_value", "insider_transaction_count",
    "insider_cumulative_shares", "insider_cumulative_value", "insider_cumulative_transactions",
]


# --- inputs ----------------------------------------------------------------

def daily_bars(spark: SparkSession, root: str, columns: list[str] = bars_ops.BAR_COLUMNS) -> DataFrame:
    """The validated daily bars, computed from the landed fetches."""
    prepare(spark)
    return bars_ops.daily_bars(landing.read_price_bars(spark, root), columns)


def curated_statements(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return st_ops.curate_statements(landing.read_statement_items(spark, root))


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return ins_ops.clean_trades(landing.read_insider_trades(spark, root))


def insider_days(spark: SparkSession, root: str) -> DataFrame:
    return ins_ops.daily_totals(clean_trades(spark, root))


# --- the panel -------------------------------------------------------------

def insider_attached(aligned: DataFrame) -> DataFrame:
    """Turns the as-of insider struct into the day's totals (0 when none) and
    their running sums over the ticker's bars."""
    out = aligned.withColumns({
        "insider_shares": F.coalesce(F.col("_ins.shares"), F.lit(0).cast("bigint")),
        "insider_value": F.coalesce(F.col("_ins.value"), F.lit(0.0)),
        "insider_transaction_count": F.coalesce(F.col("_ins.transaction_count"), F.lit(0).cast("bigint")),
    }).drop("_ins")
    w = ind.cumulative()
    return out.withColumns({
        "insider_cumulative_shares": F.sum("insider_shares").over(w).cast("bigint"),
        "insider_cumulative_value": F.sum("insider_value").over(w),
        "insider_cumulative_transactions": F.sum("insider_transaction_count").over(w).cast("bigint"),
    })


def attach_insider(bars: DataFrame, days: DataFrame, carry: bool = True) -> DataFrame:
    """Insider totals per bar and their running sums.

    ``carry=True``: each bar takes the latest trade day's totals, so a day's
    totals repeat until the next trade day (the panel's definition).
    ``carry=False``: each trade day is booked once, on the first bar on or
    after it.
    """
    if carry:
        return insider_attached(timeline.align_asof(bars, insider_days=days))
    booked = timeline.insider_since_previous_bar(bars, days).withColumns({
        "insider_shares": F.col("insider_shares").cast("bigint"),
        "insider_transaction_count": F.col("insider_transaction_count").cast("bigint")})
    w = ind.cumulative()
    return booked.withColumns({
        "insider_cumulative_shares": F.sum("insider_shares").over(w).cast("bigint"),
        "insider_cumulative_value": F.sum("insider_value").over(w),
        "insider_cumulative_transactions": F.sum("insider_transaction_count").over(w).cast("bigint"),
    })


def with_indicators(bars: DataFrame) -> DataFrame:
    """The panel's averages, RSI, past returns and forward return."""
    return ind.forward_return(ind.trailing_returns(ind.rsi(ind.moving_averages(bars))))


def panel_bars(bars: DataFrame, curated: DataFrame, days: DataFrame, lag_days: int = 0,
               carry: bool = True) -> DataFrame:
    """One row per daily bar with indicators, target, insider totals and the
    ``period_end`` of the annual statements that it sees, materialized.

    ``lag_days`` delays when a fiscal period becomes visible (publication
    lag; 0 = from its period end). ``carry=False`` books each insider day once
    instead of repeating it on later bars.

    One exchange on ticker feeds the as-of timeline and every indicator window.
    """
    base = bars.select("ticker", "date", "open", "high", "low", "close", "volume", "dividends")
    periods = timeline.visible_periods(curated, lag_days)
    if carry:
        panel = insider_attached(timeline.align_asof(base, periods=periods, insider_days=days))
    else:
        panel = attach_insider(timeline.align_asof(base, periods=periods), days, carry=False)
    # Cut lineage once: the matched periods and the join of their values both read
    # the windowed bars, which must not be recomputed from the landed fetches.
    return cut_lineage(with_indicators(panel))


def build_panel(bars: DataFrame, curated: DataFrame, days: DataFrame, lag_days: int = 0,
                carry: bool = True) -> DataFrame:
    """The panel: ``panel_bars`` with their statement values. The carried maps
    (one small row per ticker and fiscal period) join last."""
    rows = panel_bars(bars, curated, days, lag_days, carry)
    return timeline.attach_statement_values(rows, curated).select(*PANEL_COLUMNS)


def landed_panel_bars(spark: SparkSession, root: str) -> DataFrame:
    """``panel_bars`` of the landing tables under ``root``."""
    shared_dir(spark)
    return panel_bars(daily_bars(spark, root), curated_statements(spark, root), insider_days(spark, root))


def panel_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The panel and the ``year`` of each row, in an order that suits writing a folder per year."""
    rows = landed_panel_bars(spark, root).withColumn("year", F.year("date"))
    return timeline.attach_statement_values(rows, curated_statements(spark, root), first="year").select(*PANEL_COLUMNS, "year")


def panel(spark: SparkSession, root: str, lag_days: int = 0, carry: bool = True) -> DataFrame:
    """The panel over the landing tables under ``root``."""
    shared_dir(spark)
    return build_panel(daily_bars(spark, root), curated_statements(spark, root), insider_days(spark, root),
                       lag_days=lag_days, carry=carry)


def panel_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The panel without its statement values: the same rows, and neither read
    nor join of the statements."""
    base = daily_bars(spark, root, ["ticker", "date", "open", "high", "low", "close", "volume", "dividends"])
    df = with_indicators(insider_attached(timeline.align_asof(base, insider_days=insider_days(spark, root))))
    return df.select(*[c for c in PANEL_COLUMNS if c != "statement_values"])


def panel_numeric_columns(df: DataFrame) -> list[str]:
    """The panel columns: numeric top-level columns, in panel order."""
    numeric = ("double", "float", "bigint", "int", "smallint", "tinyint", "decimal")
    return [f.name for f in df.schema.fields if f.dataType.simpleString().split("(")[0] in numeric]


# --- jobs ------------------------------------------------------------------

def merge_bar_winners(spark: SparkSession, landed: DataFrame, path: str) -> str:
    """Merge landed fetches into the bar-winners table (one row per ticker and
    trading day with its fetch and validity), rewriting only the months the
    fetches touch. The latest fetch wins whatever the arrival order, so a
    rerun, or a resumed run, leaves the table unchanged."""
    from ..sources.sinks import upsert_partitions

    def month(df):
        return df.withColumn("month", F.date_format("date", "yyyy-MM"))

    def combine(rows: DataFrame) -> DataFrame:
        best = bars_ops.latest_fetch_per_day(rows.drop("reject_reason", "month"))
        return month(bars_ops.classify_bars(best))

    best = bars_ops.classify_bars(bars_ops.latest_fetch_per_day(bars_ops.normalize_landed_bars(landed)))
    return upsert_partitions(spark, month(best), path, ["ticker", "date"], "month", combine=combine)


def upsert_daily_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed price fetches into the daily bars table (latest fetch wins);
    invalid winners stay in the table's quarantine view, never replaced by an
    older fetch."""
    prepare(spark)
    path = merge_bar_winners(spark, landing.read_price_bars(spark, root), table_dir(spark, root, "bar_winners"))
    return read_table(spark, path).where(F.col("reject_reason").isNull()).select(*bars_ops.BAR_COLUMNS)


def bar_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose latest fetch failed validation, with the reason, after
    merging the landed fetches into the bar-winners table."""
    prepare(spark)
    path = merge_bar_winners(spark, landing.read_price_bars(spark, root), table_dir(spark, root, "bar_winners"))
    return (read_table(spark, path).where(F.col("reject_reason").isNotNull())
            .select("ticker", "date", "open", "high", "low", "close", "volume", "fetch_id", "fetched_at",
                    "reject_reason"))


def statement_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed statement rows whose period end cannot be parsed, kept for review."""
    prepare(spark)
    return st_ops.statement_quarantine(landing.read_statement_items(spark, root))


def curate_statements_job(spark: SparkSession, root: str) -> DataFrame:
    from ..sources.sinks import overwrite_table
    prepare(spark)
    landed = landing.read_statement_items(spark, root)
    overwrite_table(st_ops.statement_quarantine(landed), table_dir(spark, root, "statement_quarantine"))
    path = overwrite_table(st_ops.curate_statements(landed), table_dir(spark, root, "curated_statements"))
    return spark.read.parquet(path)


def build_feature_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the panel and write it as Parquet partitioned by year, replacing
    the previous panel as a whole."""
    from ..sources.sinks import overwrite_table
    df = panel_by_year(spark, root)
    path = overwrite_table(df, table_dir(spark, root, "panel"), partition_by=["year"])
    return spark.read.schema(df.schema).parquet(path).select(*PANEL_COLUMNS)


def statement_wide_annual_job(spark: SparkSession, root: str) -> DataFrame:
    return st_ops.annual_wide(curated_statements(spark, root))


def bars_with_latest_statement_job(spark: SparkSession, root: str) -> DataFrame:
    bars = daily_bars(spark, root).select("ticker", "date")
    out = timeline.bars_with_statements(bars, curated_statements(spark, root))
    return out.select("ticker", "date", "period_end", "statement_values")


def minimum_slice_pe_job(spark: SparkSession, root: str) -> DataFrame:
    """Close, 50-bar average, RSI and P/E from the latest statement, per bar."""
    from ..functions.expressions import safe_divide
    bars = daily_bars(spark, root).select("ticker", "date", "close")
    df = ind.rsi(ind.moving_averages(bars, windows=(50,)))
    df = timeline.bars_with_statements(df, curated_statements(spark, root))
    eps = safe_divide(timeline.statement_value("income_stmt", "Net Income"),
                      timeline.statement_value("balance_sheet", "Share Issued"))
    df = df.withColumn("eps", eps).withColumn("pe_ratio", safe_divide(F.col("close"), F.col("eps")))
    return df.select("ticker", "date", "close", "sma_50", "rsi", "eps", "pe_ratio")


def insider_trades_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_trades(spark, root)


def insider_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return insider_days(spark, root)


def insider_summary_by_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    return ins_ops.summary_by_ticker(clean_trades(spark, root))


def distinct_insiders_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return ins_ops.distinct_insiders_approx(clean_trades(spark, root))


def _insider_attached(spark: SparkSession, root: str) -> DataFrame:
    bars = daily_bars(spark, root).select("ticker", "date")
    return insider_attached(timeline.align_asof(bars, insider_days=insider_days(spark, root)))


def insider_daily_attached_job(spark: SparkSession, root: str) -> DataFrame:
    return _insider_attached(spark, root)


def insider_crossover_job(spark: SparkSession, root: str) -> DataFrame:
    df = _insider_attached(spark, root)
    df = df.withColumns({"insider_ma5": F.avg("insider_shares").over(ind.last_n(5)),
                         "insider_ma20": F.avg("insider_shares").over(ind.last_n(20))})
    df = df.withColumn("insider_crossover", F.col("insider_ma5") - F.col("insider_ma20"))
    return df.select("ticker", "date", "insider_ma5", "insider_ma20", "insider_crossover")


def insider_zscore_job(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window
    from ..functions.expressions import safe_divide
    df = _insider_attached(spark, root)
    whole = Window.partitionBy("ticker")
    z = safe_divide(F.col("insider_shares") - F.avg("insider_shares").over(whole),
                    F.stddev_samp("insider_shares").over(whole))
    return df.select("ticker", "date", z.alias("insider_shares_z"))


# --- bar indicators ----------------------------------------------------------

def _bars(spark, root, *cols):
    return daily_bars(spark, root).select("ticker", "date", *cols)


def moving_averages_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.moving_averages(_bars(spark, root, "close")).drop("close")


def rsi_14_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.rsi(_bars(spark, root, "close")).drop("close")


def trailing_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.trailing_returns(_bars(spark, root, "close")).drop("close")


def forward_return_5_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.forward_return(_bars(spark, root, "close")).drop("close")


def ema_macd_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.ema_macd(_bars(spark, root, "close"))


def bollinger_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger(_bars(spark, root, "close")).drop("close")


def on_balance_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.on_balance_volume(_bars(spark, root, "close", "volume")).select("ticker", "date", "obv")


def stochastic_oscillator_job(spark: SparkSession, root: str) -> DataFrame:
    df = ind.stochastic(_bars(spark, root, "high", "low", "close"))
    return df.select("ticker", "date", "stoch_k", "stoch_d")


def average_true_range_job(spark: SparkSession, root: str) -> DataFrame:
    df = ind.average_true_range(_bars(spark, root, "high", "low", "close"))
    return df.select("ticker", "date", "true_range", "atr")


def rolling_price_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.rolling_volatility(_bars(spark, root, "close")).drop("close")


def momentum_10_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.momentum(_bars(spark, root, "close")).drop("close")


def net_insider_transactions(bars: DataFrame, flow: DataFrame) -> DataFrame:
    """Per bar the shares that insiders bought less those they sold on the latest
    trade day up to it, 0 before the first, and the change from the previous bar.

    ``flow``: (ticker, trade_date, net_shares)."""
    days = flow.select("ticker", "trade_date", F.col("net_shares").alias("shares"), F.lit(0.0).alias("value"), F.lit(0).alias("transaction_count"))
    level = F.coalesce(F.col("_ins.shares"), F.lit(0).cast("bigint"))
    carried = timeline.align_asof(bars.select("ticker", "date"), insider_days=days).select("ticker", "date", level.alias("net_insider_shares"))
    change = F.col("net_insider_shares") - F.lag("net_insider_shares").over(ind.by_ticker())
    return carried.withColumn("net_insider_change", change)


def net_insider(df: DataFrame, mode: str = "level") -> DataFrame:
    """``net_insider_transactions``: the insider shares carried by each bar
    (``'level'``), or their change from the previous bar (``'diff'``)."""
    c = F.col("insider_shares")
    value = c if mode == "level" else c - F.lag("insider_shares").over(ind.by_ticker())
    return df.withColumn("net_insider_transactions", value)
