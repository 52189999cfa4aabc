"""Options and helpers: ticker lists, universes, publication lag, one-off
insider booking, column selection, ordering, unions, one-hot columns."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketloom.operators import bars as bars_ops
from marketloom.operators import frames, timeline
from marketloom.plans.panel import attach_insider, net_insider
from marketloom.sources.landing import read_panel_csv, read_tickers

D = dt.date(2023, 1, 1)


def day(n):
    return D + dt.timedelta(days=n - 1)


def test_read_tickers_drops_header_and_blanks(spark):
    d = tempfile.mkdtemp(prefix="run-tickers-")
    path = os.path.join(d, "tickers.csv")
    with open(path, "w") as f:
        # made-up symbols, with a header line and a blank line as exporters write them
        f.write("Ticker\nAAA.L\n\n 3IN.L \nBBB.L\n")
    assert [r["ticker"] for r in read_tickers(spark, path).collect()] == ["AAA.L", "3IN.L", "BBB.L"]


def test_bars_for_universe_window(spark):
    bars = spark.createDataFrame([("AAA.L", day(1)), ("AAA.L", day(10)), ("BBB.L", day(10))],
                                 "ticker string, date date")
    uni = spark.createDataFrame([("AAA.L",)], "ticker string")
    out = bars_ops.bars_for_universe(bars, uni, day(11), days=5).collect()
    assert [(r["ticker"], r["date"]) for r in out] == [("AAA.L", day(10))]


def test_publication_lag(spark):
    curated = spark.createDataFrame([("AAA.L", "income_stmt", "annual", day(2), "a", 1.0)],
                                    "ticker string, statement string, frequency string, period_end date, "
                                    "item string, value double")
    bars = spark.createDataFrame([("AAA.L", day(i)) for i in range(1, 6)], "ticker string, date date")
    out = timeline.bars_with_statements(bars, curated, lag_days=2).orderBy("date").collect()
    assert [r["statement_values"].get("income_stmt:a") for r in out] == [None, None, None, 1.0, 1.0]


def test_insider_booked_once(spark):
    bars = spark.createDataFrame([("AAA.L", day(i)) for i in range(1, 5)], "ticker string, date date")
    days = spark.createDataFrame([("AAA.L", day(2), 100, 5.0, 1)],
                                 "ticker string, trade_date date, shares bigint, value double, transaction_count bigint")
    once = attach_insider(bars, days, carry=False).orderBy("date").collect()
    assert [r["insider_shares"] for r in once] == [0, 100, 0, 0]
    assert [r["insider_cumulative_shares"] for r in once] == [0, 100, 100, 100]
    carried = attach_insider(bars, days).orderBy("date").collect()
    assert [r["insider_cumulative_shares"] for r in carried] == [0, 100, 200, 300]
    diff = net_insider(attach_insider(bars, days), "diff").orderBy("date").collect()
    assert [r["net_insider_transactions"] for r in diff] == [None, 100, 0, 0]


def test_weekend_trade_books_on_next_bar(spark):
    bars = spark.createDataFrame([("AAA.L", day(1)), ("AAA.L", day(4))], "ticker string, date date")
    days = spark.createDataFrame([("AAA.L", day(2), 7, 1.0, 1), ("AAA.L", day(3), 3, 1.0, 0)],
                                 "ticker string, trade_date date, shares bigint, value double, transaction_count bigint")
    once = attach_insider(bars, days, carry=False).orderBy("date").collect()
    assert [r["insider_shares"] for r in once] == [0, 10]


def test_frames_helpers(spark, tmp_path=None):
    df = spark.createDataFrame([("A", 1.0, 2), ("B", 3.0, 4)], "ticker string, sma_5 double, n bigint")
    assert frames.select_columns(df, numeric=True).columns == ["sma_5", "n"]
    assert frames.select_columns(df, prefix="sma").columns == ["sma_5"]
    assert [r["ticker"] for r in frames.ordered_rows(df, ["sma_5"], n=1, tail=True).collect()] == ["B"]
    u = frames.union_panels([df, spark.createDataFrame([("C", 9)], "ticker string, extra int")])
    assert u.count() == 3 and "extra" in u.columns
    oh = frames.one_hot(df, "ticker", ["A", "B", "Z"]).orderBy("ticker").collect()
    assert [(r["Ticker_A"], r["Ticker_B"], r["Ticker_Z"]) for r in oh] == [(1, 0, 0), (0, 1, 0)]


def test_panel_csv_reads_back(spark):
    d = tempfile.mkdtemp(prefix="run-csv-")
    df = spark.createDataFrame([("A", D, None, 1.5)], "ticker string, date date, x double, y double")
    df.write.mode("overwrite").option("header", "true").csv(os.path.join(d, "p"))
    back = read_panel_csv(spark, os.path.join(d, "p"), schema="ticker string, date date, x double, y double")
    r = back.first()
    assert r["x"] is None and r["y"] == 1.5 and r["date"] == D


def test_panel_options_keep_rows_and_book_each_day_once(spark):
    from marketloom.plans import panel as P
    from .conftest import data_dir
    root = data_dir("odd")
    base = P.panel(spark, root)
    alt = P.panel(spark, root, lag_days=60, carry=False)
    assert alt.count() == base.count()
    last = alt.groupBy("ticker").agg(F.max_by("insider_cumulative_shares", "date").alias("cum"),
                                     F.max("date").alias("last"))
    days = P.insider_days(spark, root)
    want = (days.join(last, "ticker").where(F.col("trade_date") <= F.col("last"))
            .groupBy("ticker").agg(F.sum("shares").alias("s")))
    got = {r["ticker"]: r["cum"] for r in last.collect()}
    for r in want.collect():
        assert got[r["ticker"]] == r["s"]
    lagged = alt.where(F.size("statement_values") > 0).count()
    assert lagged <= base.where(F.size("statement_values") > 0).count()
