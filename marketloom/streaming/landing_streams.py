"""Continuous versions of the bar, insider, quote and snapshot jobs.

Each stream reads a landing table as files arrive, in any order and batch
split, and merges every micro-batch into a table with ``foreachBatch``. The
merges are idempotent (a replayed batch rewrites the same rows), and the
checkpoint makes a restarted stream resume where it stopped, so the final
tables do not depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import exchange_date, exchange_day_end, nan_to_null
from ..operators import bars as bars_ops
from ..operators import insider as ins_ops
from ..session import cut_lineage, prepare, table_dir
from ..sources import landing
from ..sources import snapshots as snap
from ..sources.sinks import append_new_keys, path_exists, read_table, upsert_partitions


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single landed file is
    addressed by a one-file glob."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_landing_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(landing.SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_stream_path(spark, landing.table_path(root, name)))


def _run(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(batch_fn)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _month(c: str):
    return F.date_format(F.col(c), "yyyy-MM")


# --- daily bars ----------------------------------------------------------------

def stream_daily_bars(spark: SparkSession, root: str, out: str) -> str:
    """Keep the bar-winners table current as fetches land: each micro-batch is
    merged like a batch upsert, so a late fetch never overrides a winner with
    a later fetched_at."""
    from ..plans.panel import merge_bar_winners
    prepare(spark)
    winners = f"{out}/winners"

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_bar_winners(spark, df, winners)

    _run(read_landing_stream(spark, root, "price_bars"), batch, f"{out}/_checkpoint")
    return winners


def stream_upsert_daily_bars_job(spark: SparkSession, root: str) -> DataFrame:
    winners = stream_daily_bars(spark, root, table_dir(spark, root, "stream_bars"))
    w = read_table(spark, winners)
    return w.where(F.col("reject_reason").isNull()).select(*bars_ops.BAR_COLUMNS)


# --- insider totals ----------------------------------------------------------------

def _identity_condition(a: DataFrame, b: DataFrame):
    cond = None
    for c in ins_ops.TRADE_IDENTITY:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return cond


def stream_insider_totals(spark: SparkSession, root: str, out: str) -> str:
    """Distinct trades and per-day totals, updated for the affected days only.

    New trades (null-safe comparison on every descriptive column) are added to
    the trades table; the totals of the (ticker, day)s they fall on are then
    recomputed from all known trades of those days and merged.
    """
    prepare(spark)
    trades_path, totals_path = f"{out}/trades", f"{out}/totals"

    def batch(df: DataFrame, batch_id: int) -> None:
        trades = cut_lineage(df.select(*ins_ops.TRADE_IDENTITY).dropDuplicates()
                             .withColumn("trade_date", exchange_date("start_date"))
                             .withColumn("month", _month("trade_date")))
        fresh = trades
        if path_exists(spark, trades_path):
            months = [r[0] for r in trades.select("month").distinct().collect()]
            known = spark.read.schema(trades.schema).parquet(trades_path).where(F.col("month").isin(months))
            fresh = trades.join(known, _identity_condition(trades, known), "left_anti")
        fresh.write.mode("append").partitionBy("month").parquet(trades_path)
        # Totals are recomputed for every day the batch mentions, not only for
        # days with new trades, so a batch replayed after a stop between the
        # two writes still brings the totals up to date.
        days = trades.select("ticker", "trade_date", "month").distinct()
        months = [r[0] for r in days.select("month").distinct().collect()]
        all_trades = spark.read.schema(trades.schema).parquet(trades_path).where(F.col("month").isin(months))
        touched = all_trades.join(days, ["ticker", "trade_date", "month"], "left_semi")
        totals = ins_ops.daily_totals(touched).withColumn("month", _month("trade_date"))
        upsert_partitions(spark, totals, totals_path, ["ticker", "trade_date"], "month")

    _run(read_landing_stream(spark, root, "insider_trades"), batch, f"{out}/_checkpoint")
    return totals_path


def stream_insider_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    path = stream_insider_totals(spark, root, table_dir(spark, root, "stream_insider"))
    return read_table(spark, path).select("ticker", "trade_date", "shares", "value", "transaction_count")


# --- latest quote board ------------------------------------------------------------

def stream_latest_quote_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticker: its most recent trading day's latest fetch; a bar
    fetched before the end of its own trading day is provisional."""
    prepare(spark)
    out = table_dir(spark, root, "stream_quotes")
    board = f"{out}/board"

    def best(rows: DataFrame) -> DataFrame:
        payload = F.struct("date", "close", "volume", "fetched_at", "fetch_id")
        order = F.struct("date", "fetched_at", "fetch_id")
        return rows.groupBy("ticker").agg(F.max_by(payload, order).alias("w")).select("ticker", "w.*")

    def batch(df: DataFrame, batch_id: int) -> None:
        cand = best(df.select("ticker", exchange_date("bar_time").alias("date"),
                              nan_to_null("close").alias("close"), "volume", "fetched_at", "fetch_id"))
        cand = cand.withColumn("bucket", F.lit(0))
        upsert_partitions(spark, cand, board, ["ticker"], "bucket",
                          combine=lambda rows: best(rows.drop("bucket")).withColumn("bucket", F.lit(0)))

    _run(read_landing_stream(spark, root, "price_bars"), batch, f"{out}/_checkpoint")
    q = read_table(spark, board)
    return q.select("ticker", "date", "close", "volume", "fetched_at",
                    (F.col("fetched_at") < exchange_day_end("date")).alias("provisional"))


# --- snapshot decoding ---------------------------------------------------------------

def stream_snapshot_decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Decode snapshots as they land: bad payloads to the quarantine, table
    cells appended once per snapshot (a replayed batch adds nothing)."""
    from ..plans.snapshots import CELL_COLUMNS, quarantine, table_cells
    prepare(spark)
    out = table_dir(spark, root, "stream_snapshots")

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = cut_lineage(snap.with_decoded(df))
        append_new_keys(spark, quarantine(decoded), f"{out}/quarantine", ["snapshot_id"])
        cells = table_cells(decoded)
        append_new_keys(spark, cells, f"{out}/cells", ["snapshot_id", "row_pos", "column_name"],
                        partition_by=["dataset"])

    _run(read_landing_stream(spark, root, "snapshots"), batch, f"{out}/_checkpoint")
    if not path_exists(spark, f"{out}/cells"):
        return spark.createDataFrame([], table_cells_schema())
    return read_table(spark, f"{out}/cells").select(*CELL_COLUMNS)


def table_cells_schema() -> str:
    return ("snapshot_id bigint, ticker string, dataset string, fetched_at timestamp, row_pos int, "
            "row_key string, column_name string, cell_number double, cell_text string")
