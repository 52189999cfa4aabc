"""Analysts' views of all listed companies, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import safe_divide
from ..sources import landing
from .panel import daily_bars
from .snapshots import analyst_recommendations_job, earnings_dates_history_job, earnings_estimates_job, price_targets_latest_job

GRADES = ["strong_buy", "buy", "hold", "sell", "strong_sell"]  # rated 1 to 5


def scorecard(listings: DataFrame, ratings: DataFrame, targets: DataFrame, estimates: DataFrame, earnings: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per listing. A lower rating is more favourable; what a company lacks is NULL.

    Every side is brought down to one row per ticker before it is joined.
    """
    counts = [F.coalesce(F.col(g), F.lit(0)) for g in GRADES]
    rating = safe_divide(sum(i * n for i, n in enumerate(counts, 1)).cast("double"), sum(counts).cast("double"))
    now, before = (F.max(F.when(F.col("period") == p, rating)) for p in ("0m", "-3m"))
    rated = ratings.groupBy("ticker").agg(now.alias("rating"), (now - before).alias("rating_change"))
    latest = bars.groupBy("ticker").agg(F.max_by("close", "date").alias("close"))
    growth = estimates.where("horizon = '+1y'").select("ticker", F.col("growth").alias("expected_growth"))
    record = earnings.where("reported and surprise_pct is not null").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_reported"), F.avg((F.col("surprise_pct") > 0).cast("double")).alias("beat_share"))
    joined = listings.select("ticker", "company_name")
    for side in (rated, targets.select("ticker", "mean"), latest, growth, record):
        joined = joined.join(side, "ticker", "left")
    return joined.select("ticker", "company_name", "rating", "rating_change", (safe_divide("mean", "close") - 1).alias("target_upside"),
                         "expected_growth", F.coalesce("n_reported", F.lit(0)).cast("long").alias("n_reported"), "beat_share")


def analyst_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """Rating and its trend, price target, expected growth and earnings surprises per listed company."""
    return scorecard(landing.read_listings(spark, root), analyst_recommendations_job(spark, root), price_targets_latest_job(spark, root),
                     earnings_estimates_job(spark, root), earnings_dates_history_job(spark, root), daily_bars(spark, root))
