"""Snapshot jobs checked against straightforward Python over the raw payloads."""

import datetime as dt
import json
import math
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from marketloom.plans import snapshots

from .conftest import data_dir
from .helpers import assert_frames_match, to_pandas

LONDON = ZoneInfo("Europe/London")


@pytest.fixture(scope="module")
def raw():
    df = pd.read_parquet(f"{data_dir('odd')}/snapshots.parquet")
    docs = []
    for r in df.itertuples(index=False):
        try:
            doc = json.loads(r.payload)
            bad = None if not (isinstance(doc, dict) and set(doc) <= {"ticker"}) else "empty"
        except ValueError:
            doc, bad = None, "invalid_json"
        fetched = None if pd.isna(r.fetched_at) else r.fetched_at.to_pydatetime().replace(tzinfo=None)
        docs.append({"snapshot_id": r.snapshot_id, "ticker": r.ticker, "dataset": r.dataset,
                     "fetched_at": fetched, "payload": r.payload, "doc": doc, "bad": bad})
    return docs


def _latest(items):
    return max(items, key=lambda d: (d["fetched_at"] is not None, d["fetched_at"] or dt.datetime.min,
                                     d["snapshot_id"]))


def _num(v):
    if v is None or isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def test_quarantine(spark, raw):
    want = pd.DataFrame([(d["snapshot_id"], d["ticker"], d["dataset"], d["bad"], len(d["payload"]))
                         for d in raw if d["bad"]],
                        columns=["snapshot_id", "ticker", "dataset", "reason", "payload_length"])
    got = to_pandas(snapshots.quarantine_bad_payloads_job(spark, data_dir("odd")))
    assert_frames_match(got, want, ["snapshot_id"])


def test_price_targets_latest(spark, raw):
    fields = ["current", "low", "high", "mean", "median"]
    per = {}
    for d in raw:
        if d["dataset"] == "analyst_price_targets" and not d["bad"] and isinstance(d["doc"], dict) \
                and any(k in d["doc"] for k in fields):
            per.setdefault(d["ticker"], []).append(d)
    rows = []
    for t, items in per.items():
        d = _latest(items)
        vals = [_num(d["doc"].get(k)) for k in fields]
        cur, mean = vals[0], vals[3]
        up = None if cur in (None, 0) or mean is None else mean / cur - 1
        rows.append((t, d["snapshot_id"], *vals, up))
    want = pd.DataFrame(rows, columns=["ticker", "snapshot_id", *fields, "upside"])
    got = to_pandas(snapshots.price_targets_latest_job(spark, data_dir("odd")))
    assert_frames_match(got, want, ["ticker"])


def _instant(text):
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def test_share_count_series(spark, raw):
    rows = []
    for d in raw:
        if d["dataset"] != "shares" or d["bad"] or not isinstance(d["doc"], dict):
            continue
        doc = d["doc"]
        if isinstance(doc.get("index"), list):
            entries = list(zip(doc["index"], doc.get("data") or []))
        elif isinstance(doc.get("data"), list):
            entries = [(e.get("index"), e.get("0")) for e in doc["data"]]
        else:
            continue
        for k, (ts, v) in enumerate(entries):
            try:
                inst = _instant(ts)
            except (TypeError, ValueError):
                inst = None
            shares = None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)
            rows.append((d["snapshot_id"], d["ticker"], k, None if inst is None else inst.replace(tzinfo=None),
                         None if inst is None else inst.astimezone(LONDON).date(), shares))
    want = pd.DataFrame(rows, columns=["snapshot_id", "ticker", "entry_pos", "reported_at", "trade_date", "shares"])
    got = to_pandas(snapshots.share_count_series_job(spark, data_dir("odd")))
    assert_frames_match(got, want, ["snapshot_id", "entry_pos"])


def test_company_profiles_latest(spark, raw):
    per = {}
    for d in raw:
        if d["dataset"] == "info" and not d["bad"] and isinstance(d["doc"], dict):
            per.setdefault(d["ticker"], []).append(d)
    rows = []
    for t, items in per.items():
        d = _latest(items)
        doc = d["doc"]

        def long(k):
            v = doc.get(k)
            return None if v is None else int(v)
        officers = doc.get("companyOfficers")
        rows.append((t, d["snapshot_id"], doc.get("longName"), doc.get("sector"), doc.get("country"),
                     doc.get("currency"), doc.get("financialCurrency"), long("fullTimeEmployees"),
                     long("marketCap"), long("sharesOutstanding"), len(officers) if officers else 0))
    want = pd.DataFrame(rows, columns=["ticker", "snapshot_id", "long_name", "sector", "country", "currency",
                                       "financial_currency", "full_time_employees", "market_cap",
                                       "shares_outstanding", "n_officers"])
    got = to_pandas(snapshots.company_profiles_latest_job(spark, data_dir("odd")))
    assert_frames_match(got, want, ["ticker"])


def test_news_articles(spark, raw):
    sightings = {}
    for d in raw:
        if d["dataset"] != "news" or d["bad"] or not isinstance(d["doc"], dict):
            continue
        for pos, a in enumerate(d["doc"].get("data") or []):
            if a.get("uuid") is None:
                continue
            sightings.setdefault(a["uuid"], []).append((d, pos, a))
    rows = []
    for uuid, items in sightings.items():
        d, pos, a = max(items, key=lambda s: (s[0]["fetched_at"] is not None,
                                              s[0]["fetched_at"] or dt.datetime.min, s[0]["snapshot_id"], -s[1]))
        related = set()
        for dd, _, aa in items:
            related.update(t for t in (aa.get("relatedTickers") or []) if t is not None)
            related.add(dd["ticker"])
        thumbs = (a.get("thumbnail") or {}).get("resolutions") or []
        ts = a.get("providerPublishTime")
        rows.append((uuid, a.get("title"), a.get("publisher"), a.get("link"),
                     None if ts is None else dt.datetime.fromtimestamp(int(ts), dt.timezone.utc).replace(tzinfo=None),
                     sorted(related), len(items), len(thumbs)))
    want = pd.DataFrame(rows, columns=["uuid", "title", "publisher", "link", "published_at", "related_tickers",
                                       "n_sightings", "n_thumbnails"])
    got = to_pandas(snapshots.news_articles_job(spark, data_dir("odd")))
    got["related_tickers"] = got["related_tickers"].map(list)
    assert_frames_match(got, want, ["uuid"])


def _tables(raw, dataset):
    for d in raw:
        doc = d["doc"]
        if d["dataset"] == dataset and not d["bad"] and isinstance(doc, dict) \
                and all(isinstance(doc.get(k), list) for k in ("columns", "index", "data")):
            yield d, doc


def test_earnings_dates_history(spark, raw):
    best = {}
    for d, doc in _tables(raw, "earnings_dates"):
        cols = doc["columns"]
        for i, key in enumerate(doc["index"]):
            if i >= len(doc["data"]):
                continue
            row = dict(zip(cols, doc["data"][i]))
            try:
                inst = _instant(key)
            except (TypeError, ValueError):
                continue
            order = (d["fetched_at"] is not None, d["fetched_at"] or dt.datetime.min, d["snapshot_id"], i)
            k = (d["ticker"], inst)
            if k not in best or order > best[k][0]:
                best[k] = (order, row)
    rows = []
    for (t, inst), (_, row) in best.items():
        rep = _num(row.get("Reported EPS"))
        rows.append((t, inst.replace(tzinfo=None), inst.astimezone(LONDON).date(), _num(row.get("EPS Estimate")),
                     rep, _num(row.get("Surprise(%)")), rep is not None))
    want = pd.DataFrame(rows, columns=["ticker", "announced_at", "announce_date", "eps_estimate", "reported_eps",
                                       "surprise_pct", "reported"])
    got = to_pandas(snapshots.earnings_dates_history_job(spark, data_dir("odd")))
    assert_frames_match(got, want, ["ticker", "announced_at"])


def test_fund_holder_positions(spark, raw):
    per = {}
    for d, doc in _tables(raw, "mutualfund_holders"):
        per.setdefault(d["ticker"], []).append((d, doc))
    valid_latest = {}
    for d in raw:
        if d["dataset"] == "mutualfund_holders" and not d["bad"]:
            valid_latest.setdefault(d["ticker"], []).append(d)
    rows = []
    for t, items in valid_latest.items():
        d = _latest(items)
        doc = d["doc"]
        if not (isinstance(doc, dict) and all(isinstance(doc.get(k), list) for k in ("columns", "index", "data"))):
            continue
        for i, _ in enumerate(doc["index"]):
            if i >= len(doc["data"]):
                continue
            row = dict(zip(doc["columns"], doc["data"][i]))
            dr = row.get("Date Reported")
            date = dt.date.fromisoformat(dr[:10]) if isinstance(dr, str) else None
            sh, val = _num(row.get("Shares")), _num(row.get("Value"))
            rows.append((t, d["snapshot_id"], i, date, row.get("Holder") if isinstance(row.get("Holder"), str) else None,
                         _num(row.get("pctHeld")), None if sh is None else int(sh), None if val is None else int(val)))
    want = pd.DataFrame(rows, columns=["ticker", "snapshot_id", "row_pos", "date_reported", "holder", "pct_held",
                                       "shares", "value"])
    got = to_pandas(snapshots.fund_holder_positions_job(spark, data_dir("odd")))
    assert_frames_match(got, want, ["ticker", "row_pos"])
