"""Laws the jobs must keep: streams equal their batch jobs, exports round-trip,
samples and sketches stay within their promises, and one ticker's rows never
depend on another's."""

import json
import os
import tempfile

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketloom.plans import panel, quality, snapshots
from marketloom.streaming import landing_streams

from .conftest import data_dir
from .helpers import assert_frames_match, to_pandas

ODD = "odd"


def test_stream_bars_equal_batch(spark):
    root = data_dir(ODD)
    got = to_pandas(landing_streams.stream_upsert_daily_bars_job(spark, root))
    want = to_pandas(panel.daily_bars(spark, root))
    assert_frames_match(got, want, ["ticker", "date"])


def test_stream_insider_totals_equal_batch(spark):
    root = data_dir(ODD)
    got = to_pandas(landing_streams.stream_insider_daily_totals_job(spark, root))
    want = to_pandas(panel.insider_daily_totals_job(spark, root))
    assert_frames_match(got, want, ["ticker", "trade_date"])


def test_stream_snapshot_cells_equal_batch(spark):
    root = data_dir(ODD)
    got = to_pandas(landing_streams.stream_snapshot_decode_job(spark, root))
    want = to_pandas(snapshots.decode_snapshot_tables_job(spark, root))
    assert_frames_match(got, want, ["snapshot_id", "row_pos", "column_name"])


def test_upsert_and_log_reruns_add_nothing(spark):
    root = data_dir(ODD)
    a = panel.upsert_daily_bars_job(spark, root).count()
    b = panel.upsert_daily_bars_job(spark, root).count()
    assert a == b
    n1 = snapshots.snapshot_log_append_job(spark, root).count()
    n2 = snapshots.snapshot_log_append_job(spark, root).count()
    assert n1 == n2 == spark.read.parquet(f"{root}/snapshots.parquet").count()


def test_series_encoding_decodes_back(spark):
    root = data_dir(ODD)
    series = to_pandas(snapshots.share_count_series_job(spark, root))
    series = series[series["reported_at"].notna()]
    for r in snapshots.encode_series_json_job(spark, root).collect():
        entries = series[series["snapshot_id"] == r["snapshot_id"]].sort_values("entry_pos")
        doc = json.loads(r["document"])
        if r["encoding"] == "object":
            assert len(doc) == len(entries) == r["n_entries"]
        else:
            assert [e["value"] for e in doc] == [None if pd.isna(v) else int(v) for v in entries["shares"]]


def test_sample_per_ticker_counts(spark):
    root = data_dir("sf0.001")
    pn = panel.panel(spark, root)
    sizes = {r["ticker"]: r["count"] for r in pn.groupBy("ticker").count().collect()}
    got = {r["ticker"]: r["count"] for r in quality.sample_per_ticker(pn).groupBy("ticker").count().collect()}
    assert got == {t: min(8, n) for t, n in sizes.items()}
    again = {tuple(r) for r in quality.sample_per_ticker(pn.repartition(3)).collect()}
    assert again == {tuple(r) for r in quality.sample_per_ticker(pn).collect()}


def test_approx_quartiles_within_rank_tolerance(spark):
    root = data_dir("sf0.001")
    approx = to_pandas(quality.describe_numeric_approx_job(spark, root)).set_index("column")
    pn = to_pandas(panel.panel(spark, root))
    for c in approx.index:
        vals = pd.to_numeric(pn[c], errors="coerce").astype(float)
        vals = vals[vals.notna() & ~vals.isin([float("inf"), float("-inf")])].sort_values().to_numpy()
        if len(vals) == 0:
            continue
        for q, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            v = approx.loc[c, name]
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks, (c, name, v)
            target = q * (len(vals) - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * len(vals) + 1, (c, name)


def test_distinct_insiders_exact_when_small(spark):
    root = data_dir(ODD)
    clean = to_pandas(panel.insider_trades_clean_job(spark, root))
    clean = clean[clean["insider"].notna()]
    ident = clean["insider"].map(lambda s: " ".join(s.split()).casefold())
    want = ident.groupby(clean["ticker"]).nunique().to_dict()
    got = {r["ticker"]: r["approx_distinct_insiders"] for r in panel.distinct_insiders_approx_job(spark, root).collect()}
    assert got == want


@pytest.fixture(scope="module")
def without_one_ticker():
    src = data_dir(ODD)
    out = tempfile.mkdtemp(prefix="run-law-")
    tickers = sorted(pq.read_table(f"{src}/price_bars.parquet").column("ticker").unique().to_pylist())
    dropped = tickers[0]
    for t in ("price_bars", "statement_items", "insider_trades"):
        tab = pq.read_table(f"{src}/{t}.parquet")
        tab = tab.filter(pc.not_equal(tab.column("ticker"), dropped))
        pq.write_table(tab, os.path.join(out, f"{t}.parquet"))
    return out, dropped


def test_panel_rows_do_not_depend_on_other_tickers(spark, without_one_ticker):
    root, dropped = without_one_ticker
    full = panel.panel(spark, data_dir(ODD)).where(F.col("ticker") != dropped)
    part = panel.panel(spark, root)
    got = to_pandas(part.drop("statement_values"))
    want = to_pandas(full.drop("statement_values"))
    assert_frames_match(got, want, ["ticker", "date"])


@pytest.mark.parametrize("folder", [ODD, "sf0.001"])
def test_exact_quartiles_match_numpy(spark, folder):
    import numpy as np
    root = data_dir(folder)
    got = to_pandas(quality.describe_numeric_job(spark, root)).set_index("column")
    pn = to_pandas(panel.panel(spark, root))
    for c in got.index:
        vals = pd.to_numeric(pn[c], errors="coerce").astype(float).to_numpy()
        vals = vals[np.isfinite(vals)]
        for q, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            want = float(np.percentile(vals, q * 100)) if len(vals) else None
            have = got.loc[c, name]
            if want is None:
                assert pd.isna(have)
            else:
                assert have == pytest.approx(want, rel=1e-9, abs=1e-9), (c, name)
        assert got.loc[c, "count"] == len(vals)


def test_streams_resume_without_duplicates(spark):
    root = data_dir(ODD)
    first = landing_streams.stream_snapshot_decode_job(spark, root).count()
    again = landing_streams.stream_snapshot_decode_job(spark, root).count()
    assert first == again
    bars1 = landing_streams.stream_upsert_daily_bars_job(spark, root).count()
    bars2 = landing_streams.stream_upsert_daily_bars_job(spark, root).count()
    assert bars1 == bars2 == panel.daily_bars(spark, root).count()
