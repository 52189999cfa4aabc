"""Proposed line items for vendor labels, by agreement of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, table_dir
from ..sources import landing
from ..sources.sinks import overwrite_table
from .companies import yearly_annual_values
from .panel import curated_statements
from .scrape import scrape_statement_cells_job

TOLERANCE = 0.01
#: Width of the buckets of logarithms; values that agree are in one bucket or in two side by side.
BUCKET = 0.02


def latest_page_values(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """One non-null value per (ticker, label, year): that of the page fetched last."""
    return (cells.where(F.col("value").isNotNull()).join(pages.select("page_id", "fetched_at"), "page_id")
            .groupBy("ticker", "label", "year").agg(F.max_by("value", F.struct("fetched_at", "page_id")).alias("value")))


def propose_mappings(vendor: DataFrame, known: DataFrame, label_map: DataFrame) -> DataFrame:
    """For every vendor label the line item and scale under which its values agree
    most often with the statements, next to the mapping in use.

    ``vendor``: (ticker, label, year, value); ``known``: (ticker, year,
    statement, item, statement_value). Values that agree are found by an
    equality join on buckets of their size, so the work follows the agreements
    and not the pairs of labels and items. The targets in ``label_map`` play no
    part; only its scales are tried.
    """
    scales = F.array(*[F.lit(r[0]) for r in label_map.select("scale").distinct().collect()]).cast("array<double>")  # a fixed, small table

    def bucket(value):
        return F.when(value == 0, F.lit(0)).otherwise(F.floor(F.ln(F.abs(value)) / BUCKET))

    scaled = vendor.withColumn("scale", F.explode(scales)).withColumn("x", F.col("value") * F.col("scale"))
    near = scaled.withColumn("bucket", F.explode(F.when(F.col("x") == 0, F.array(F.lit(0).cast("bigint")))
                                                 .otherwise(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: bucket(F.col("x")) + d))))
    placed = known.withColumns({"bucket": bucket(F.col("statement_value")), "sign": F.signum("statement_value")})
    agree = near.withColumn("sign", F.signum("x")).join(placed, ["ticker", "year", "sign", "bucket"]).where(
        F.abs(F.col("x") - F.col("statement_value")) <= TOLERANCE * F.abs("statement_value"))
    counts = agree.groupBy("label", "statement", "item", "scale").agg(F.count(F.lit(1)).alias("n_agreeing"))
    most = F.max("n_agreeing").over(Window.partitionBy("label"))
    likely = cut_lineage(counts.withColumn("most", most).where("n_agreeing = most").drop("most"))

    both = vendor.join(likely.select("label", "statement", "item").distinct(), "label").join(known, ["ticker", "year", "statement", "item"])
    compared = both.groupBy("label", "statement", "item").agg(F.count(F.lit(1)).alias("n_compared"))
    order = F.struct("n_compared", "statement", "item", -F.col("scale"))
    best = likely.join(compared, ["label", "statement", "item"]).groupBy("label").agg(
        F.min_by(F.struct("statement", "item", "scale", "n_agreeing", "n_compared"), order).alias("p"))
    return (vendor.select("label").distinct().join(best, "label", "left").join(label_map.select("label", "statement", "item"), "label", "left")
            .select("label", F.col("statement").alias("mapped_statement"), F.col("item").alias("mapped_item"),
                    F.col("p.statement").alias("proposed_statement"), F.col("p.item").alias("proposed_item"), F.col("p.scale").alias("proposed_scale"),
                    F.coalesce("p.n_agreeing", F.lit(0).cast("bigint")).alias("n_agreeing"), F.coalesce("p.n_compared", F.lit(0).cast("bigint")).alias("n_compared")))


def propose_label_mappings_job(spark: SparkSession, root: str) -> DataFrame:
    """Proposed mappings of all vendor labels; how many known ones were found
    again goes to the table ``label_proposals_checked``."""
    vendor = cut_lineage(latest_page_values(scrape_statement_cells_job(spark, root), landing.read_vendor_pages(spark, root)))
    known = cut_lineage(yearly_annual_values(curated_statements(spark, root)))
    found = cut_lineage(propose_mappings(vendor, known, landing.read_label_map(spark, root)))
    again = (F.col("mapped_statement") == F.col("proposed_statement")) & (F.col("mapped_item") == F.col("proposed_item"))
    overwrite_table(found.agg(F.count("mapped_item").alias("n_mapped"), F.count_if(again).alias("n_found_again")),
                    table_dir(spark, root, "label_proposals_checked"))
    return found
