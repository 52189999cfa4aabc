"""Room and work that large tables take, told from plans and stored rows."""

import datetime
import os

import numpy as np
from pyspark.sql import functions as F

from marketloom.llm.components import FEW_TASKS, connected_components
from marketloom.llm.storage import new_folder
from marketloom.operators import indicators, timeline
from marketloom.plans import fundamentals
from marketloom.session import cut_lineage
from marketloom.sources import pages, snapshots

DAY = datetime.date(2022, 1, 3)
CURATED = "ticker string, statement string, frequency string, period_end date, item string, value double"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bars_and_statements(spark):
    bars = spark.createDataFrame([("A.L", DAY + datetime.timedelta(d), 10.0 + d, DAY if d > 400 else None) for d in range(0, 700, 7)],
                                 "ticker string, date date, close double, period_end date")
    return cut_lineage(bars), spark.createDataFrame([("A.L", "income_stmt", "annual", DAY, "Net Income", 5.0)], CURATED)


def test_statement_values_join_in_the_order_of_the_year_folders(spark):
    bars, curated = bars_and_statements(spark)
    joined = timeline.attach_statement_values(bars.withColumn("year", F.year("date")).hint("merge"), curated, first="year")
    assert joined.where(F.size("statement_values") > 0).count() == bars.where("period_end is not null").count() > 0
    assert joined.count() == bars.count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        above_join = plan(joined.sortWithinPartitions("year")).split("SortMergeJoin")[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "Sort [" not in above_join


def test_fundamental_features_do_not_move_whole_maps(spark):
    bars, curated = bars_and_statements(spark)
    found = fundamentals.with_items(bars, curated)
    assert "statement_values" not in found.columns
    assert {(r["date"] > DAY + datetime.timedelta(400), r["net_income"]) for r in found.collect()} == {(False, None), (True, 5.0)}


def test_pages_are_parsed_a_few_at_a_time(spark):
    landed = spark.createDataFrame([(1, "A.L", "<p>")], "page_id long, ticker string, html string")
    for found in (pages.extract_statement_cells(landed), pages.extract_index_codes(landed)):
        assert "BatchEvalPython" in plan(found) and "InPandas" not in plan(found)


def test_payloads_are_decoded_a_few_at_a_time(spark):
    found = snapshots.with_decoded(spark.createDataFrame([("{}",)], "payload string"))
    assert "BatchEvalPython" in plan(found) and "ArrowEvalPython" not in plan(found)


def test_linked_nodes_are_stored_in_few_files(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folder = new_folder(spark, "components-test")
        edges = spark.range(1, 200).selectExpr("id AS a", "id - id % 10 AS b")
        found = {r["node"]: r["label"] for r in connected_components(edges, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {n: n - n % 10 for n in range(200)}
    files = os.listdir(f"{folder}/edges-1".removeprefix("file:"))
    assert 0 < sum(f.startswith("part-") for f in files) <= FEW_TASKS


def test_long_averages_equal_the_mean_of_their_window(spark):
    closes = [float(d % 7) if d != 120 else None for d in range(400)]
    bars = spark.createDataFrame([("A.L", DAY + datetime.timedelta(d), c) for d, c in enumerate(closes)], "ticker string, date date, close double")
    found = indicators.moving_averages(bars)
    for d, r in enumerate(found.orderBy("date").collect()):
        for n in (50, 200):
            window = closes[max(0, d - n + 1):d + 1]
            want = None if len(window) < n or None in window else np.mean(window)
            assert r[f"sma_{n}"] == want or abs(r[f"sma_{n}"] - want) < 1e-12
