"""Technical indicators over each ticker's daily bars in date order.

Every window is partitioned by ticker and counts bars, not calendar days.
Several indicators stacked on one DataFrame share one exchange and one sort:
Spark plans windows with the same partitioning and ordering back to back.
A "full" window yields NULL until it holds its n bars, as a fixed-length
rolling statistic does.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import safe_divide

KEYS = ["ticker", "date"]


def by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def last_n(n: int) -> Window:
    return by_ticker().rowsBetween(-(n - 1), Window.currentRow)


def cumulative() -> Window:
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier() -> Window:
    return by_ticker().rowsBetween(Window.unboundedPreceding, -1)


def full_window(agg, c: str | Column, n: int) -> Column:
    """``agg`` over the last n bars, NULL unless all n bars hold a value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c).over(last_n(n)) == n, agg(c).over(last_n(n)))


def forward_filled(c: str) -> Column:
    return F.last(c, ignorenulls=True).over(cumulative())


def moving_averages(df: DataFrame, windows=(50, 200)) -> DataFrame:
    """Means of the last n closes, NULL unless all n bars have one.

    Spark adds up such a frame anew for every bar, so the sum is all that is
    asked of it; how many closes it holds follows from their running count.
    """
    upto = df.withColumn("_n", F.count("close").over(cumulative()))
    held = {n: F.col("_n") - F.coalesce(F.lag("_n", n).over(by_ticker()), F.lit(0)) for n in windows}
    return upto.withColumns({f"sma_{n}": F.when(held[n] == n, F.sum(F.col("close").cast("double")).over(last_n(n)) / n) for n in windows}).drop("_n")


def rsi(df: DataFrame, period: int = 14, name: str = "rsi") -> DataFrame:
    """Relative strength index with simple means of gains and losses.

    The first bar's change counts as 0; no losses with gains gives 100, a flat
    window gives NULL.
    """
    d = F.coalesce(F.col("close") - F.lag("close").over(by_ticker()), F.lit(0.0))
    step = df.withColumn("_d", d)

    def mean(change: Column) -> Column:  # every bar has a change, so the bars alone tell whether the window is full
        return F.when(F.row_number().over(by_ticker()) >= period, F.sum(F.greatest(change, F.lit(0.0))).over(last_n(period)) / period)

    step = step.withColumns({"_g": mean(F.col("_d")), "_l": mean(-F.col("_d"))})
    value = (F.when(F.col("_l") == 0, F.when(F.col("_g") > 0, F.lit(100.0)))
             .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide(F.col("_g"), F.col("_l")))))
    return step.withColumn(name, value).drop("_d", "_g", "_l")


def trailing_returns(df: DataFrame, lags=(1, 5, 10, 20)) -> DataFrame:
    """return_lag_k = close / close k bars earlier - 1."""
    return df.withColumns({
        f"return_lag_{k}": safe_divide(F.col("close"), F.lag("close", k).over(by_ticker())) - 1
        for k in lags})


def forward_return(df: DataFrame, horizon: int = 5, name: str = "target") -> DataFrame:
    """Close ``horizon`` bars later over today's close, minus 1."""
    return df.withColumn(name, safe_divide(F.lead("close", horizon).over(by_ticker()), F.col("close")) - 1)


def bollinger(df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    out = df.withColumns({f"sma_{n}": full_window(F.avg, "close", n),
                          f"std_{n}": full_window(F.stddev_samp, "close", n)})
    return out.withColumns({
        "upper_band": F.col(f"sma_{n}") + k * F.col(f"std_{n}"),
        "lower_band": F.col(f"sma_{n}") - k * F.col(f"std_{n}")})


def on_balance_volume(df: DataFrame) -> DataFrame:
    """Running sum of volume signed by direction (+1 when the return is >= 0).

    A NULL volume takes the latest earlier volume; the first bar counts -1.
    """
    step = df.withColumns({
        "_v": forward_filled("volume"),
        "_ret": safe_divide(F.col("close"), F.lag("close").over(by_ticker())) - 1})
    signed = F.when(F.col("_ret") >= 0, F.col("_v")).otherwise(-F.col("_v"))
    obv = F.when(F.col("_v").isNotNull(), F.sum(signed).over(cumulative()))
    return step.withColumn("obv", obv.cast("bigint")).drop("_v", "_ret")


def stochastic(df: DataFrame, n: int = 14, d: int = 3) -> DataFrame:
    step = df.withColumns({"_h": forward_filled("high"), "_lw": forward_filled("low")})
    lo = full_window(F.min, "_lw", n)
    hi = full_window(F.max, "_h", n)
    step = step.withColumns({"_lo": lo, "_hi": hi})
    k = F.when(F.col("_hi") != F.col("_lo"),
               F.lit(100.0) * (F.col("close") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    step = step.withColumn("stoch_k", k)
    step = step.withColumn("stoch_d", full_window(F.avg, "stoch_k", d))
    return step.drop("_h", "_lw", "_lo", "_hi")


def average_true_range(df: DataFrame, n: int = 14) -> DataFrame:
    step = df.withColumns({"_h": forward_filled("high"), "_lw": forward_filled("low"),
                           "_pc": F.lag("close").over(by_ticker())})
    hl = F.col("_h") - F.col("_lw")
    tr = F.when(F.col("_pc").isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("_h") - F.col("_pc")), F.abs(F.col("_lw") - F.col("_pc"))))
    step = step.withColumn("true_range", tr)
    step = step.withColumn("atr", full_window(F.avg, "true_range", n))
    return step.drop("_h", "_lw", "_pc")


def rolling_volatility(df: DataFrame, windows=(20, 50)) -> DataFrame:
    """Sample standard deviation of the close price level (not of returns)."""
    return df.withColumns({f"rolling_std_{n}": full_window(F.stddev_samp, "close", n) for n in windows})


def momentum(df: DataFrame, n: int = 10) -> DataFrame:
    return df.withColumn(f"momentum_{n}", F.col("close") - F.lag("close", n).over(by_ticker()))


def lag_features(df: DataFrame, cols, lags=(1, 2, 3, 5, 10, 20)) -> DataFrame:
    return df.withColumns({f"{c}_lag_{k}": F.lag(c, k).over(by_ticker()) for c in cols for k in lags})


# --- exponential averages -------------------------------------------------
# A recursion has no window frame, so EMA runs as one grouped Arrow pass per
# ticker over a narrow (ticker, date, close) projection. A ticker's history is
# one row per trading day, so each group stays small whatever the universe.

EMA_SCHEMA = "ticker string, date date, ema_12 double, ema_26 double, macd double, macd_signal double"


def _ema(values: pd.Series, span: int) -> pd.Series:
    return values.ewm(span=span, adjust=False).mean()


def _ema_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    close = pdf["close"].astype("float64")
    ema_12 = _ema(close, 12)
    ema_26 = _ema(close, 26)
    macd = ema_12 - ema_26
    return pd.DataFrame({"ticker": pdf["ticker"], "date": pdf["date"], "ema_12": ema_12,
                         "ema_26": ema_26, "macd": macd, "macd_signal": _ema(macd, 9)})


def ema_macd(df: DataFrame) -> DataFrame:
    """ema_12, ema_26 (y0 = x0, y = a*x + (1-a)*y_prev, a = 2/(span+1)), macd and
    its 9-bar signal, per ticker."""
    return (df.select("ticker", "date", "close")
            .groupBy("ticker").applyInPandas(_ema_group, EMA_SCHEMA))
