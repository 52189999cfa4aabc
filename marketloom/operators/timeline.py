"""Backward as-of alignment of statements and insider days onto daily bars.

Spark has no public as-of join for DataFrames, and an inequality join would
pair every bar with every earlier period of its ticker. Instead the bars and
the right-hand rows are unioned into one per-ticker timeline, and each bar
takes the last right-hand value at or before it with ``last(..., ignorenulls)``
over a cumulative window. One exchange on ``ticker``, one sort, linear work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .statements import item_key

# Right-hand rows sort before a bar of the same date, so a period ending on a
# trading day is visible on that day.
_RIGHT, _BAR = 0, 1


def _timeline_window():
    return (Window.partitionBy("ticker").orderBy("date", "_side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def align_asof(bars: DataFrame, periods: DataFrame | None = None,
               insider_days: DataFrame | None = None) -> DataFrame:
    """Attach to each bar the latest period_end and the latest insider day.

    ``periods``: (ticker, period_end[, visible_from]) distinct annual periods.
    ``insider_days``: (ticker, trade_date, shares, value, transaction_count).
    Returns the bar columns plus ``period_end`` and, when insider days are
    given, ``_ins`` (a struct of that day's totals or NULL).
    Both alignments share one timeline pass.
    """
    bar_cols = bars.columns
    null_bar = [F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in bar_cols
                if c not in ("ticker", "date")]
    extra = []
    if periods is not None:
        extra.append("period_end")
    if insider_days is not None:
        extra.append("_ins")

    def right(df: DataFrame, date_col: str, period, ins) -> DataFrame:
        cols = [F.col("ticker"), F.col(date_col).alias("date")] + null_bar + [F.lit(_RIGHT).alias("_side")]
        if periods is not None:
            cols.append(period.alias("period_end"))
        if insider_days is not None:
            cols.append(ins.alias("_ins"))
        return df.select(*cols)

    ins_type = "struct<shares:bigint,value:double,transaction_count:bigint>"
    full = bars.select(*bars.columns, F.lit(_BAR).alias("_side"))
    if periods is not None:
        full = full.withColumn("period_end", F.lit(None).cast("date"))
    if insider_days is not None:
        full = full.withColumn("_ins", F.lit(None).cast(ins_type))
    if periods is not None:
        # a period enters the timeline when it becomes visible (its end, or
        # later when a publication lag applies) and carries its period end
        date_col = "visible_from" if "visible_from" in periods.columns else "period_end"
        full = full.unionByName(right(periods, date_col, F.col("period_end"),
                                      F.lit(None).cast(ins_type)))
    if insider_days is not None:
        ins = F.struct(F.col("shares").cast("bigint").alias("shares"),
                       F.col("value").cast("double").alias("value"),
                       F.col("transaction_count").cast("bigint").alias("transaction_count"))
        full = full.unionByName(right(insider_days, "trade_date", F.lit(None).cast("date"), ins))
    w = _timeline_window()
    out = full.select(*bar_cols, "_side",
                      *[F.last(c, ignorenulls=True).over(w).alias(c) for c in extra])
    return out.where(F.col("_side") == _BAR).drop("_side")


def annual_periods(curated: DataFrame) -> DataFrame:
    """Distinct annual period ends per ticker, over all three statements."""
    return (curated.where(F.col("frequency") == "annual")
            .select("ticker", "period_end").distinct())


def visible_periods(curated: DataFrame, lag_days: int = 0) -> DataFrame:
    """Annual periods with the date from which bars may see them.

    ``lag_days`` models a publication delay: a period becomes visible that
    many days after it ends (0 = from its period end, no delay).
    """
    periods = annual_periods(curated)
    return periods.withColumn("visible_from", F.date_add("period_end", lag_days))


def carried_statement_values(curated: DataFrame, matched: DataFrame) -> DataFrame:
    """For each matched (ticker, period_end), the statement-values map a bar
    matched to it carries.

    A key takes the matched period's non-null value, else the value it had on
    the previous matched period; so values carry forward from bar to bar, and a
    period no bar matched contributes nothing. Works on the small period table
    only: a ticker has one row per fiscal year, and the per-period maps are
    folded in order with ``map_zip_with``.
    """
    annual = (curated.where((F.col("frequency") == "annual") & F.col("value").isNotNull())
              .join(matched, ["ticker", "period_end"], "left_semi"))
    per_period = (annual.groupBy("ticker", "period_end")
                  .agg(F.map_from_entries(F.collect_list(
                      F.struct(F.concat_ws(":", "statement", "item").alias("k"), F.col("value").alias("v"))))
                      .alias("m")))
    per_period = matched.join(per_period, ["ticker", "period_end"], "left")
    w = (Window.partitionBy("ticker").orderBy("period_end")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    history = F.collect_list(F.coalesce(F.col("m"), F.create_map().cast("map<string,double>"))).over(w)
    return per_period.select("ticker", "period_end", fold_maps(history).alias("statement_values"))


def fold_maps(maps: F.Column) -> F.Column:
    """One map of a list of maps: each key has its value in the last map that holds one."""
    return F.aggregate(maps, F.create_map().cast("map<string,double>"),
                       lambda acc, m: F.map_zip_with(acc, m, lambda k, a, b: F.coalesce(b, a)))


def bars_with_statements(bars: DataFrame, curated: DataFrame, lag_days: int = 0) -> DataFrame:
    """Each daily bar with its matched annual period and carried statement values.

    With ``lag_days`` > 0 a bar sees a period only once it is published
    ``lag_days`` after its end.
    """
    aligned = cut_lineage(align_asof(bars, periods=visible_periods(curated, lag_days)))
    return attach_statement_values(aligned, curated)


def insider_since_previous_bar(bars: DataFrame, insider_days: DataFrame) -> DataFrame:
    """Insider totals booked once, on the first bar on or after each trade day
    (no repetition on later bars): per bar, the sum over the insider days after
    the previous bar and up to this one; 0 when none."""
    cols = ["shares", "value", "transaction_count"]
    right = insider_days.select("ticker", F.col("trade_date").alias("date"),
                                *[F.col(c).alias(f"_{c}") for c in cols], F.lit(_RIGHT).alias("_side"))
    left = bars.select(*bars.columns, F.lit(_BAR).alias("_side"))
    full = left.unionByName(right, allowMissingColumns=True)
    w = _timeline_window()
    running = full.select(*bars.columns, "_side",
                          *[F.sum(F.coalesce(f"_{c}", F.lit(0))).over(w).alias(f"_cum_{c}") for c in cols])
    only_bars = running.where(F.col("_side") == _BAR)
    wb = Window.partitionBy("ticker").orderBy("date")
    return only_bars.select(*bars.columns, *[
        (F.col(f"_cum_{c}") - F.coalesce(F.lag(f"_cum_{c}").over(wb), F.lit(0))).alias(f"insider_{c}")
        for c in cols])


def matched_statement_values(aligned: DataFrame, curated: DataFrame) -> DataFrame:
    """The carried map of every (ticker, period_end) that bars are matched to."""
    matched = aligned.where(F.col("period_end").isNotNull()).select("ticker", "period_end").distinct()
    return carried_statement_values(curated, matched)


def attach_statement_values(aligned: DataFrame, curated: DataFrame, first: str | None = None) -> DataFrame:
    """Join carried maps onto bars that already carry ``period_end``.

    ``aligned`` is read twice (matched periods, then the join), so callers pass
    a checkpointed or stored DataFrame. A sort-merge join leaves the rows in
    the order of the column ``first``, so that a writer that parts them by it
    need not sort them again with their maps.
    """
    carried, keys = matched_statement_values(aligned, curated), ["ticker", "period_end"]
    if first:
        carried = carried.join(aligned.select(first, *keys).distinct(), keys)
        keys = [first, *keys]
    out = aligned.join(carried, keys, "left")
    return out.withColumn("statement_values",
                          F.coalesce("statement_values", F.create_map().cast("map<string,double>")))


def statement_value(statement: str, item: str) -> F.Column:
    """One item's value from a bar's statement-values map."""
    return F.col("statement_values").getItem(item_key(statement, item))
