"""Maintained tables after a stop, and payloads with odd values."""

from pyspark.sql import functions as F
from marketloom.plans import snapshots
from marketloom.plans.panel import merge_bar_winners
from marketloom.sources import sinks
from marketloom.sources.landing import PRICE_BARS_SCHEMA, read_price_bars
from marketloom.sources.snapshots import parse_instant

from .conftest import data_dir

ROWS = "k long, part string, v string"


def table(spark, path):
    return sorted(tuple(r) for r in sinks.read_table(spark, path).select("k", "part", "v").collect())


def test_merge_after_a_first_write_that_was_stopped(spark, tmp_path):
    path = str(tmp_path / "t")
    (tmp_path / "t" / "_temporary").mkdir(parents=True)  # all that such a write leaves
    sinks.upsert_partitions(spark, spark.createDataFrame([(1, "a", "x")], ROWS), path, ["k"], "part")
    assert table(spark, path) == [(1, "a", "x")]
    log = str(tmp_path / "log")
    (tmp_path / "log" / "_temporary").mkdir(parents=True)
    sinks.append_new_keys(spark, spark.createDataFrame([(1, "a", "x")], ROWS), log, ["k"], ["part"])
    assert table(spark, log) == [(1, "a", "x")]


def test_merge_finishes_what_a_stopped_one_left(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    sinks.upsert_partitions(spark, spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], ROWS), path, ["k"], "part")

    def stopped(spark, version, path, partition_col):
        for file in (tmp_path / "t" / "part=a").iterdir():  # old files are gone, new ones not there yet
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(sinks, "_replace_partitions", stopped)
        try:
            sinks.upsert_partitions(spark, spark.createDataFrame([(3, "a", "y")], ROWS), path, ["k"], "part")
        except InterruptedError:
            pass
    sinks.upsert_partitions(spark, spark.createDataFrame([(4, "b", "z")], ROWS), path, ["k"], "part")
    assert table(spark, path) == [(1, "a", "x"), (2, "b", "x"), (3, "a", "y"), (4, "b", "z")]


def test_empty_first_batch_then_any_order(spark, tmp_path):
    landed = read_price_bars(spark, data_dir("sf0.001"))
    halves = [landed.where("fetch_id % 2 = 0"), landed.where("fetch_id % 2 = 1")]
    found = []
    for i, batches in enumerate((halves, halves[::-1])):
        path = str(tmp_path / f"t{i}")
        merge_bar_winners(spark, spark.createDataFrame([], PRICE_BARS_SCHEMA), path)
        assert sinks.read_table(spark, path).count() == 0
        for b in batches:
            merge_bar_winners(spark, b, path)
        found.append(sorted(map(str, sinks.read_table(spark, path).collect())))
    assert found[0] == found[1] and found[0]


def test_odd_payload_values(spark, tmp_path):
    # made-up payloads: half a surrogate pair, an infinite count, a null count
    table_ = '{"columns": ["period", "buy", "hold"], "index": [0], "data": [["\\ud83d", Infinity, 3]], "ticker": "A.L"}'
    series = '{"name": "A.L", "index": ["2024-01-01T00:00:00.250Z", "2024-01-01T00:00:00.250Z"], "data": [null, 7]}'
    rows = [(1, "A.L", "recommendations", None, table_), (2, "A.L", "shares", None, series)]
    spark.createDataFrame(rows, "snapshot_id long, ticker string, dataset string, fetched_at timestamp, payload string").write.parquet(
        str(tmp_path / "snapshots.parquet"))
    found = snapshots.analyst_recommendations_job(spark, str(tmp_path)).first()
    assert (found.period, found.hold) == ("?", 3)
    document = snapshots.encode_series_json_job(spark, str(tmp_path)).first().document
    assert '"value":null' in document and '"value":7' in document


def test_instants_keep_fractions(spark):
    texts = spark.createDataFrame([("2024-01-01T00:00:00.250Z",), ("2024-01-01 01:00:00.25+01:00",), ("2024-01-01 00:00:00",)], "t string")
    assert [r[0] for r in texts.select(F.unix_micros(parse_instant(F.col("t"))) % 1_000_000).collect()] == [250_000, 250_000, 0]
