"""Insider trades: de-duplication across fetches and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import exchange_date

TRADE_IDENTITY = ["ticker", "start_date", "insider", "position", "transaction",
                  "shares", "value", "ownership", "url"]


def clean_trades(landed: DataFrame) -> DataFrame:
    """One row per distinct trade; a trade repeats in every later fetch.

    Grouping on every descriptive column treats NULLs as equal. The partial
    aggregation collapses repeats before the shuffle, so a trade copied into
    many fetches does not concentrate rows in one task.
    """
    return (landed.groupBy(*TRADE_IDENTITY)
            .agg(F.min("fetched_at").alias("first_seen"),
                 F.count_distinct("fetch_id").alias("n_fetches"))
            .select("ticker", exchange_date("start_date").alias("trade_date"),
                    "insider", "position", "transaction", "shares", "value",
                    "ownership", "url", "first_seen", "n_fetches"))


def _totals() -> list:
    """Summed shares and value (0 when all NULL) and the number of trades with a named insider."""
    return [F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
            F.count("insider").alias("transaction_count")]


def daily_totals(clean: DataFrame) -> DataFrame:
    """Unsigned totals per (ticker, trade_date): sales are not negated."""
    return clean.groupBy("ticker", "trade_date").agg(*_totals())


def net_flow(clean: DataFrame) -> DataFrame:
    """Per (ticker, trade_date), shares of purchases less shares of sales, told
    apart by the first word of the transaction text, and the unsigned totals."""
    kind = F.lower(F.regexp_extract("transaction", r"^\s*(\w+)", 1))
    signed = F.when(kind == "purchase", F.col("shares")).when(kind == "sale", -F.col("shares"))
    return clean.groupBy("ticker", "trade_date").agg(
        F.coalesce(F.sum(signed), F.lit(0)).cast("bigint").alias("net_shares"), *_totals())


def summary_by_ticker(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("total_shares")))


def insider_identity(name) -> F.Column:
    """Name identity ignoring case and spacing: trimmed, inner white-space runs
    collapsed, case-folded (upper then lower folds e.g. 'ß' to 'ss')."""
    collapsed = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
    return F.lower(F.upper(collapsed))


def distinct_insiders_approx(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct insider identities per ticker with a mergeable HLL
    sketch: exact for small counts (coupon mode), about 0.8% standard error
    beyond (lgK 14, 16 KB per ticker)."""
    named = clean.where(F.col("insider").isNotNull())
    return (named.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(insider_identity(F.col("insider")), lg_config_k))
                 .cast("bigint").alias("approx_distinct_insiders")))
