"""Readers of the raw landing tables, each with an explicit schema.

Every landing table is one Parquet dataset named ``<root>/<table>.parquet``.
Reading with a declared schema keeps the jobs independent of whatever a
writer inferred and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

PRICE_BARS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STATEMENT_ITEMS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("period_end", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

INSIDER_TRADES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("insider", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("transaction", T.StringType()),
    T.StructField("shares", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("ownership", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

VENDOR_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LABEL_MAP_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("scale", T.DoubleType()),
])

SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "price_bars": PRICE_BARS_SCHEMA,
    "statement_items": STATEMENT_ITEMS_SCHEMA,
    "insider_trades": INSIDER_TRADES_SCHEMA,
    "snapshots": SNAPSHOTS_SCHEMA,
    "vendor_pages": VENDOR_PAGES_SCHEMA,
    "label_map": LABEL_MAP_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def read_price_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def read_statement_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statement_items")


def read_insider_trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "insider_trades")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def read_vendor_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_pages")


def read_label_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_map")


def read_tickers(spark: SparkSession, path: str) -> DataFrame:
    """A ticker list: the first column of a headerless CSV, one symbol per
    line. A 'Ticker' header line, written by some list exporters, is dropped;
    blank lines are skipped."""
    from pyspark.sql import functions as F
    df = spark.read.schema("ticker string").option("header", "false").csv(path)
    t = F.trim(F.col("ticker"))
    return df.select(t.alias("ticker")).where(t.isNotNull() & (t != "") & (F.lower(t) != "ticker"))


def read_panel_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A headed panel CSV (as written by the CSV export); empty fields are
    missing. With no schema, column types are inferred."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
