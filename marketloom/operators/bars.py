"""Daily bars: one validated bar per ticker and trading day from landed fetches.

A (ticker, trading day) can arrive in many fetches; the latest fetch wins
(``fetched_at``, then ``fetch_id``). The winner is validated and, if invalid,
quarantined: an older fetch is never used in its place, because that would
resurrect a value the vendor has since replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import exchange_date, nan_to_null

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume",
               "dividends", "stock_splits", "fetch_id"]
PRICE_COLUMNS = ["open", "high", "low", "close"]


def normalize_landed_bars(landed: DataFrame) -> DataFrame:
    """Trading day in the exchange zone; NaN prices become NULL."""
    return landed.select(
        "ticker",
        exchange_date("bar_time").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume", "dividends", "stock_splits", "fetch_id", "fetched_at",
    )


def latest_fetch_per_day(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (ticker, date): the row of the latest fetch, or only its ``columns``.

    A single aggregation with ``max_by`` over (fetched_at, fetch_id); its partial
    (map-side) stage collapses the many repeated polls of a hot ticker before
    the shuffle. Exact repeats are identical, so any of them is the winner.
    """
    payload = F.struct(*[c for c in columns or bars.columns if c not in ("ticker", "date")])
    order = F.struct("fetched_at", "fetch_id")
    return (bars.groupBy("ticker", "date")
            .agg(F.max_by(payload, order).alias("w"))
            .select("ticker", "date", "w.*"))


def invalid_reason(df: DataFrame):
    """Why a chosen bar is rejected, or NULL when it is valid."""
    o, h, l, c = (F.col(x) for x in PRICE_COLUMNS)
    non_positive = None
    for x in (o, h, l, c):
        cond = x.isNotNull() & (x <= 0)
        non_positive = cond if non_positive is None else (non_positive | cond)
    return (F.when(c.isNull(), F.lit("missing_close"))
            .when(non_positive, F.lit("non_positive_price"))
            .when(h.isNotNull() & l.isNotNull() & (h < l), F.lit("high_below_low")))


def classify_bars(chosen: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (NULL for valid bars)."""
    return chosen.withColumn("reject_reason", invalid_reason(chosen))


def daily_bars(landed: DataFrame, columns: list[str] = BAR_COLUMNS) -> DataFrame:
    """The validated daily bars (valid winners only), with the bar columns or
    those named. Other columns than these and the prices are not shuffled."""
    needed = [c for c in BAR_COLUMNS if c in columns or c in PRICE_COLUMNS]
    chosen = classify_bars(latest_fetch_per_day(normalize_landed_bars(landed), needed))
    return chosen.where(F.col("reject_reason").isNull()).select(*columns)


def bar_quarantine(landed: DataFrame) -> DataFrame:
    """Chosen bars that failed validation, with their reason."""
    chosen = classify_bars(latest_fetch_per_day(normalize_landed_bars(landed)))
    return chosen.where(F.col("reject_reason").isNotNull())


def bars_for_universe(bars: DataFrame, universe: DataFrame, as_of, days: int = 730) -> DataFrame:
    """Daily bars of the listed tickers over the ``days`` calendar days before
    ``as_of`` (a date or date string). The date predicate is pushed to the
    scan; the universe filter is a semi-join, which AQE broadcasts when the
    universe is small at run time."""
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    window = bars.where((F.col("date") >= start) & (F.col("date") < F.lit(as_of).cast("date")))
    return window.join(universe.select("ticker").distinct(), "ticker", "left_semi")
