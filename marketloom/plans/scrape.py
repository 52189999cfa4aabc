"""Vendor pages: archive, statement cells, fiscal periods, wide view, label
mapping and coverage against the training statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, table_dir
from ..sources import landing
from ..sources import pages as pg
from ..sources.sinks import append_new_keys, read_table
from .panel import curated_statements


def statement_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages that can carry statements: HTTP 200 with a ticker."""
    prepare(spark)
    return landing.read_vendor_pages(spark, root).where((F.col("status") == 200) & F.col("ticker").isNotNull())


def raw_cells(spark: SparkSession, root: str) -> DataFrame:
    return pg.extract_statement_cells(statement_pages(spark, root))


def scrape_statement_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return pg.resolve_cells(raw_cells(spark, root))


def fiscal_periods(cells: DataFrame) -> DataFrame:
    """Distinct (page, year) from table cells and every chart category."""
    return cells.select("page_id", "ticker", "year").distinct()


def scraped_fiscal_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return fiscal_periods(raw_cells(spark, root))


def scraped_wide(cells: DataFrame) -> DataFrame:
    resolved = pg.resolve_cells(cells)
    maps = resolved.groupBy("page_id", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("values"))
    out = fiscal_periods(cells).join(maps, ["page_id", "year"], "left")
    return out.select("page_id", "ticker", "year",
                      F.coalesce("values", F.create_map().cast("map<string,double>")).alias("values"))


def scraped_statement_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return scraped_wide(raw_cells(spark, root))


def map_labels(resolved: DataFrame, label_map: DataFrame) -> DataFrame:
    """Exact-label lookup in the label map (a fixed dimension of a few dozen
    rows, so it is broadcast). Unmapped labels keep NULL targets."""
    lm = label_map.where(F.col("item").isNotNull()).select("label", "statement", "item", "scale")
    out = resolved.join(F.broadcast(lm), "label", "left")
    return out.select("page_id", "ticker", "label", "year", "value", "statement", "item", "scale",
                      (F.col("value") * F.col("scale")).alias("canonical_value"))


def map_vendor_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return map_labels(scrape_statement_cells_job(spark, root), landing.read_label_map(spark, root))


def item_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    training = (curated_statements(spark, root)
                .where((F.col("frequency") == "annual") & F.col("value").isNotNull())
                .select("statement", "item").distinct().withColumn("in_training", F.lit(True)))
    scraped = (map_vendor_labels_job(spark, root)
               .where(F.col("item").isNotNull() & F.col("canonical_value").isNotNull())
               .select("statement", "item").distinct().withColumn("in_scraped", F.lit(True)))
    both = training.join(scraped, ["statement", "item"], "full")
    t = F.coalesce("in_training", F.lit(False))
    s = F.coalesce("in_scraped", F.lit(False))
    return both.select("statement", "item", t.alias("in_training"), s.alias("in_scraped"),
                       F.when(t & s, "both").when(t, "training_only").otherwise("scraped_only").alias("coverage"))


def extract_index_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    pages = landing.read_vendor_pages(spark, root).where(F.col("status") == 200)
    codes = pg.extract_index_codes(pages)
    return codes.select("page_id", "position", "code", F.concat(F.col("code"), F.lit(".L")).alias("ticker"))


def archive_vendor_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive raw responses keyed by page_id (re-archiving adds nothing) and
    report a SHA-256 digest of each page's UTF-8 text."""
    prepare(spark)
    pages = landing.read_vendor_pages(spark, root)
    path = append_new_keys(spark, pages.select("page_id", "ticker", "url", "fetched_at", "status", "html"),
                           table_dir(spark, root, "page_archive"), ["page_id"])
    arch = read_table(spark, path)
    return arch.select("page_id", "ticker", "status", F.length("html").cast("int").alias("html_chars"),
                       F.sha2(F.col("html"), 256).alias("sha256"))
