"""Data-quality audits of the panel, feature correlation and sampling jobs.

The audits read the panel once per job and compute every per-column
statistic in one aggregation; per-row checks (incomplete rows, z-score
outliers) compare against statistics that are one row, read back as
literals rather than joined with a cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import finite_or_null, is_missing
from ..session import cut_lineage
from ..operators import profiling, timeline
from ..operators.statements import FORMULA_ITEMS, item_key
from .panel import PANEL_COLUMNS, curated_statements, daily_bars, panel_numbers, panel_numeric_columns

PRICE_TARGETS = ["open", "high", "low", "close"]


def _panel_and_columns(spark: SparkSession, root: str, passes: int = 2):
    """The panel's keys and numeric columns, stored first if they are read in several passes."""
    pn = panel_numbers(spark, root)
    return (cut_lineage(pn) if passes > 1 else pn), panel_numeric_columns(pn)


def null_profile(pn: DataFrame, cols: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count_if(is_missing(F.col(c))).alias(f"m{i}")
                                             for i, c in enumerate(cols)]
    row = pn.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("n_missing"),
                        F.when(F.col("n") > 0, F.lit(100.0) * F.col(f"m{i}") / F.col("n")).alias("pct_missing"))
               for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*structs)))


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root, passes=1)
    return null_profile(pn, cols)


def top_null_columns_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    prof = null_profile_job(spark, root)
    w = Window.orderBy(F.col("n_missing").desc(), F.col("column").asc())
    # The profile has one row per panel column, so this window is small.
    ranked = prof.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("rank", "column", "n_missing", "pct_missing")


def rows_missing_column(pn: DataFrame, column: str) -> DataFrame:
    if column not in pn.columns:
        raise ValueError(f"column {column!r} is not in the panel")
    return pn.where(is_missing(F.col(column))).select("ticker", "date")


def rows_missing_column_job(spark: SparkSession, root: str, column: str = "sma_200") -> DataFrame:
    return rows_missing_column(panel_numbers(spark, root), column)


def _incomplete_flag(cols: list[str]):
    flag = F.lit(False)
    for c in cols:
        flag = flag | is_missing(F.col(c))
    return flag


def incomplete_rows_by(pn: DataFrame, cols: list[str], key: str) -> DataFrame:
    out = (pn.groupBy(key)
           .agg(F.count_if(_incomplete_flag(cols)).alias("n_incomplete"), F.count(F.lit(1)).alias("n_rows"))
           .where(F.col("n_incomplete") > 0))
    return out.orderBy(F.col("n_incomplete").desc(), F.col(key).asc())


def incomplete_rows_by_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root, passes=1)
    return incomplete_rows_by(pn, cols, "ticker")


def incomplete_rows_by_date_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root, passes=1)
    return incomplete_rows_by(pn, cols, "date")


def diagnose_statement_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Why statement values are missing on the panel: per formula item, whether
    any bar carries it, how many do, distinct values, and whether the curated
    statements hold it at all."""
    keys = [item_key(s, i) for s, i in FORMULA_ITEMS]
    curated = curated_statements(spark, root)
    bars = timeline.align_asof(daily_bars(spark, root).select("ticker", "date"), periods=timeline.visible_periods(curated))
    # bars of one period carry the same values, so periods are weighed by their bars
    periods = cut_lineage(bars.groupBy("ticker", "period_end").agg(F.count(F.lit(1)).alias("n_bars")))
    n_rows = periods.agg(F.sum("n_bars")).first()[0] or 0
    matched = periods.where(F.col("period_end").isNotNull())
    carried = timeline.carried_statement_values(curated, matched.select("ticker", "period_end"))
    entries = (carried.join(matched, ["ticker", "period_end"]).select("n_bars", F.explode("statement_values").alias("key", "value"))
               .where(F.col("key").isin(keys)))
    per_key = entries.groupBy("key").agg(F.sum("n_bars").alias("n_non_null"),
                                         F.count_distinct("value").alias("n_distinct"))
    src = (curated.where(F.col("value").isNotNull())
           .select(F.concat_ws(":", "statement", "item").alias("key")).distinct()
           .where(F.col("key").isin(keys)).withColumn("in_source", F.lit(True)))
    items = spark.createDataFrame([(s, i, item_key(s, i)) for s, i in FORMULA_ITEMS],
                                  "statement string, item string, key string")
    out = items.join(per_key, "key", "left").join(src, "key", "left")
    nn = F.coalesce(F.col("n_non_null"), F.lit(0)).cast("bigint")
    return out.select(
        "statement", "item", (nn > 0).alias("present"), (nn == 0).alias("all_missing"),
        nn.alias("n_non_null"), (F.lit(n_rows) - nn).cast("bigint").alias("n_missing"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.col("in_source"), F.lit(False)).alias("in_source"))


def describe_numeric_job(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root, passes=2 if exact else 1)
    prof = profiling.column_profile(pn, cols, exact=exact)
    return prof.select("column", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def describe_numeric_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric_job(spark, root, exact=False)


def panel_summary_job(spark: SparkSession, root: str) -> DataFrame:
    pn = daily_bars(spark, root)  # the panel has a row for each
    return pn.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(PANEL_COLUMNS)).cast("int").alias("n_columns"),
                  F.count_distinct("ticker").alias("n_tickers"),
                  F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def non_finite_audit_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root, passes=1)
    prof = profiling.column_profile(pn, cols, exact=False, approx_accuracy=100)
    return prof.select("column", "n_infinite", "n_nan", "n_beyond_float32")


def low_variance_columns_job(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root, passes=1)
    aggs = [F.var_samp(finite_or_null(F.col(c).cast("double"))).alias(f"v{i}") for i, c in enumerate(cols)]
    row = pn.agg(*aggs)
    out = row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"v{i}").alias("variance"))
                                        for i, c in enumerate(cols)])))
    return out.where(F.col("variance") < threshold)


def zscore_outlier_rows_job(spark: SparkSession, root: str, threshold: float = 3.0, how: str = "all") -> DataFrame:
    """Rows whose |z| exceeds the threshold in every panel column at once
    (``how='all'``), or in at least one (``how='any'``)."""
    pn, cols = _panel_and_columns(spark, root)
    stats = pn.agg(*[F.avg(finite_or_null(F.col(c).cast("double"))).alias(f"a{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(finite_or_null(F.col(c).cast("double"))).alias(f"s{i}")
                     for i, c in enumerate(cols)]).first()
    zs = []
    for i, c in enumerate(cols):
        mean, std = stats[f"a{i}"], stats[f"s{i}"]
        if mean is None or std is None or std == 0:
            zs.append(F.lit(None).cast("double"))
        else:
            zs.append(F.abs((F.col(c).cast("double") - F.lit(mean)) / F.lit(std)))
    df = pn.select("ticker", "date", *[z.alias(f"_z{i}") for i, z in enumerate(zs)])
    flags = [F.coalesce(F.col(f"_z{i}") > threshold, F.lit(False)) for i in range(len(cols))]
    cond = reduce(lambda a, b: a & b, flags) if how == "all" else reduce(lambda a, b: a | b, flags)
    return df.where(cond).select("ticker", "date", F.least(*[F.col(f"_z{i}") for i in range(len(cols))])
                                 .alias("min_abs_z"))


def _iqr(prof: DataFrame) -> DataFrame:
    iqr = F.col("q75") - F.col("q25")
    return prof.select("column", F.col("count").alias("n_values"), F.col("q25").alias("q1"),
                       F.col("q75").alias("q3"),
                       (F.col("q25") - 1.5 * iqr).alias("lower"), (F.col("q75") + 1.5 * iqr).alias("upper"))


def _count_outside(pn: DataFrame, fences: DataFrame) -> DataFrame:
    rows = fences.collect()  # one row per panel column
    aggs = []
    for i, r in enumerate(rows):
        if r["lower"] is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"o{i}"))
        else:
            x = finite_or_null(F.col(r["column"]).cast("double"))
            aggs.append(F.count_if((x < F.lit(r["lower"])) | (x > F.lit(r["upper"]))).alias(f"o{i}"))
    counted = pn.agg(*aggs)
    structs = [F.struct(F.lit(r["column"]).alias("column"), F.col(f"o{i}").alias("n_outliers"))
               for i, r in enumerate(rows)]
    return fences.join(counted.select(F.inline(F.array(*structs))), "column")


def iqr_outlier_counts_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root)
    fences = _iqr(profiling.column_profile(pn, cols, exact=True))
    out = _count_outside(pn, fences)
    return out.select("column", "q1", "q3", "lower", "upper", "n_outliers",
                      (F.col("n_outliers") > 0).alias("has_outliers"))


def iqr_outliers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root)
    fences = _iqr(profiling.column_profile(pn, cols, exact=False))
    out = _count_outside(pn, fences)
    return out.select("column", "n_values", "q1", "q3", "lower", "upper", "n_outliers")


def median_imputation_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root)
    prof = profiling.column_profile(pn, cols, exact=True)
    return prof.select("column", "median", F.col("n_missing").alias("n_imputed"))


# --- correlations ----------------------------------------------------------

def feature_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root)
    return profiling.pairwise_correlations(pn, cols)


def highly_correlated(corr: DataFrame, threshold: float = 0.95) -> DataFrame:
    return corr.where(F.col("r").isNotNull() & (F.abs("r") > threshold)).select("column_a", "column_b", "r")


def highly_correlated_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return highly_correlated(feature_correlations_job(spark, root))


def pruned_feature_list_job(spark: SparkSession, root: str) -> DataFrame:
    """A column is dropped when any earlier column (dropped or not) is highly
    correlated with it; the earliest such column is named."""
    pn, cols = _panel_and_columns(spark, root)
    high = highly_correlated(profiling.pairwise_correlations(pn, cols))
    order = spark.createDataFrame(list(enumerate(cols)), "position int, column string")
    pos_a = order.withColumnsRenamed({"position": "pos_a", "column": "column_a"})
    first = (high.join(pos_a, "column_a")
             .groupBy(F.col("column_b").alias("column"))
             .agg(F.min_by("column_a", "pos_a").alias("dropped_because")))
    out = order.join(first, "column", "left")
    return out.select("column", "position", F.col("dropped_because").isNull().alias("kept"),
                      "dropped_because").orderBy("position")


def top_feature_correlations_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    pn, cols = _panel_and_columns(spark, root)
    features = [c for c in cols if c not in PRICE_TARGETS]
    pairs = [(t, f) for t in PRICE_TARGETS for f in features]
    corr = profiling.pairwise_correlations(pn, cols, pairs).where(F.col("r").isNotNull())
    w = Window.partitionBy("column_a").orderBy(F.abs("r").desc(), F.col("column_b").asc())
    ranked = corr.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("column_a").alias("target"), F.col("rank").cast("int"),
                         F.col("column_b").alias("feature"), "r")


def readiness_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per panel column: type, missing, infinite, summary statistics, low
    variance and the columns it is highly correlated with."""
    pn, cols = _panel_and_columns(spark, root)
    prof = profiling.column_profile(pn, cols, exact=True)
    high = highly_correlated(profiling.pairwise_correlations(pn, cols))
    both = high.select("column_a", "column_b").unionByName(
        high.select(F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b")))
    partners = both.groupBy(F.col("column_a").alias("column")).agg(
        F.sort_array(F.collect_list("column_b")).alias("correlated_with"))
    out = prof.join(partners, "column", "left")
    return out.select(
        "column", "data_type", "n_rows", "n_missing", "pct_missing", "n_infinite", "mean", "std",
        "min", "q25", "median", "q75", "max",
        F.when(F.col("variance").isNotNull(), F.col("variance") < 0.1).alias("low_variance"),
        F.coalesce(F.col("correlated_with"), F.array().cast("array<string>")).alias("correlated_with"))


# --- splits and samples ------------------------------------------------------

def date_split(pn: DataFrame, as_of: str = "2023-12-30", days: int = 183) -> DataFrame:
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return pn.withColumn("split", F.when(F.col("date") < cutoff, "train").otherwise("test"))


def date_split_job(spark: SparkSession, root: str) -> DataFrame:
    df = date_split(daily_bars(spark, root))
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ticker").alias("n_tickers"),
                                   F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def fraction_split(pn: DataFrame, train: float = 0.7, val: float = 0.15) -> DataFrame:
    """First floor(n*train) rows in (date, ticker) order are train, the next
    floor(n*val) validation, the rest test.

    Row numbers come from per-date counts (one small row per date, offset by a
    running sum). Most dates fall into one split as a whole; only on the dates
    that hold a border are rows ranked.
    """
    per_date = pn.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_date.withColumn("_before", F.coalesce(
        F.sum("_n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    total = F.sum("_n").over(Window.partitionBy()).cast("double")
    borders = offsets.withColumn("_train", F.floor(total * F.lit(train))).withColumn("_val", F.col("_train") + F.floor(total * F.lit(val)))

    def split(pos):
        return F.when(pos <= F.col("_train"), "train").when(pos <= F.col("_val"), "validation").otherwise("test")

    first, last = split(F.col("_before") + 1), split(F.col("_before") + F.col("_n"))
    df = pn.select("ticker", "date").join(borders.withColumn("_whole", F.when(first == last, first)), "date")
    # the ticker is part of the key on whole dates, so these do not gather in one task each
    in_date = Window.partitionBy("date", F.when(F.col("_whole").isNotNull(), F.col("ticker"))).orderBy("ticker")
    ranked = df.withColumn("_pos", F.col("_before") + F.row_number().over(in_date))
    return ranked.select("ticker", "date", F.coalesce("_whole", split(F.col("_pos"))).alias("split"))


def fraction_split_job(spark: SparkSession, root: str) -> DataFrame:
    return fraction_split(daily_bars(spark, root))


def _seeded_order(seed: int):
    return F.xxhash64(F.lit(seed), F.col("ticker"), F.col("date"))


def sample_per_ticker(pn: DataFrame, n: int = 8, seed: int = 42) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(_seeded_order(seed), F.col("date"))
    return pn.select("ticker", "date").withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def sample_per_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_per_ticker(daily_bars(spark, root))


def sample_rows_job(spark: SparkSession, root: str, n: int = 10, seed: int = 42) -> DataFrame:
    pn = daily_bars(spark, root).select("ticker", "date")
    return pn.orderBy(_seeded_order(seed), "ticker", "date").limit(n)


def category_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based codes for the listing text columns in code-point order;
    NULL is encoded as the text 'nan'."""
    from ..sources.landing import read_listings
    lst = read_listings(spark, root)
    cols = ["market", "sector", "currency"]
    long = lst.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"),
                                                  F.coalesce(F.col(c), F.lit("nan")).alias("value"))
                                         for c in cols])))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column").orderBy("value")
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"), "n_rows")
