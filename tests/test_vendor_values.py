"""Label proposals against trying every pair, the united history, listing vectors and net insider shares."""

import datetime
import random

from marketloom.operators.encoding import encode, fit_encoder
from marketloom.plans.companies import yearly_history
from marketloom.plans.mappings import propose_mappings
from marketloom.plans.panel import net_insider_transactions


def test_proposals_are_the_best_of_all_pairs(spark):
    rng = random.Random(9)
    items, scales = [("income_stmt", "x"), ("income_stmt", "y"), ("cashflow", "x")], [1.0, -1.0, 0.01]
    known = {(t, y, *i): rng.choice([0.0, 100.0, -100.0, 101.5, rng.uniform(-1e6, 1e6)]) for t in "ABCD" for y in range(2014, 2024) for i in items if rng.random() < 0.8}
    vendor = {(t, f"l{k}", y): rng.choice([1.0, -1.0, 100.0]) * known.get((t, y, *items[k % 3]), 7.0) * rng.choice([1, 1, 1.009, 1.02])
              for t in "ABCD" for y in range(2014, 2024) for k in range(5) if rng.random() < 0.8}
    vendor["A", "never", 2014] = 1e-30
    label_map = [("l0", "income_stmt", "x", 1.0), ("l1", None, None, -1.0), ("unseen", "a", "b", 0.01)]
    want = {}
    for label in {k[1] for k in vendor}:
        best = None
        for i in items:
            pairs = [(v, known[t, y, *i]) for (t, name, y), v in vendor.items() if name == label and (t, y, *i) in known]
            for s in scales:
                n = sum(abs(v * s - w) <= 0.01 * abs(w) for v, w in pairs)
                if n:
                    best = min(filter(None, [best, (-n, len(pairs), *i, -s)]))
        want[label] = (best[2], best[3], -best[4], -best[0], best[1]) if best else (None, None, None, 0, 0)
    found = propose_mappings(spark.createDataFrame([(*k, v) for k, v in vendor.items()], "ticker string, label string, year int, value double"),
                             spark.createDataFrame([(*k, v) for k, v in known.items()], "ticker string, year int, statement string, item string, statement_value double"),
                             spark.createDataFrame(label_map, "label string, statement string, item string, scale double")).collect()
    assert {r["label"]: tuple(r)[3:] for r in found} == want and len(found) == len(want)
    assert {r["label"]: r["mapped_item"] for r in found}["l0"] == "x"


def test_pages_fill_years_without_statements(spark):
    curated = [("A", "s", "annual", datetime.date(2020, 6, 30), "i", 1.0), ("A", "s", "annual", datetime.date(2020, 12, 31), "i", 2.0),
               ("A", "s", "annual", datetime.date(2021, 12, 31), "i", None), ("A", "s", "quarterly", datetime.date(2019, 12, 31), "i", 8.0)]
    vendor = [(1, "A", "b", 2020, "s", "i", 10.0), (1, "A", "b", 2021, "s", "i", 11.0), (1, "A", "a", 2021, "s", "i", 12.0), (2, "A", "b", 2021, "s", "i", 13.0),
              (1, "A", "b", 2014, "s", "i", 14.0), (1, "A", "b", 2015, "s", "i", None), (1, "A", "b", 2016, None, None, None)]
    pages = [(1, datetime.datetime(2024, 1, 2)), (2, datetime.datetime(2024, 1, 1))]
    found = yearly_history(
        spark.createDataFrame(curated, "ticker string, statement string, frequency string, period_end date, item string, value double"),
        spark.createDataFrame(vendor, "page_id long, ticker string, label string, year int, statement string, item string, canonical_value double"),
        spark.createDataFrame(pages, "page_id long, fetched_at timestamp")).orderBy("year").collect()
    assert [(r["year"], r["value"], r["source"]) for r in found] == [(2014, 14.0, "pages"), (2020, 2.0, "statements"), (2021, 12.0, "pages")]


def test_encoder_accepts_values_that_it_has_not_learnt(spark):
    kind = "ticker string, market string, sector string, currency string"
    columns = ["market", "sector", "currency"]
    encoder = fit_encoder(spark.createDataFrame([("A", "MAIN", None, "GBp"), ("B", "AIM", "Energy", "GBp")], kind), columns)
    later = spark.createDataFrame([("A", "MAIN", None, "GBp"), ("B", "AIM", "Energy", "GBp"), ("C", "AIM", "Mining", "GBP")], kind)
    assert [(r["size"], r["positions"]) for r in encode(later, encoder, columns).orderBy("ticker").collect()] == [(5, [1, 3, 4]), (5, [0, 2, 4]), (5, [0])]


def test_net_insider_shares_carry_forward(spark):
    day = [datetime.date(2023, 5, d) for d in range(1, 8)]
    bars = spark.createDataFrame([("A", d) for d in day[:4]], "ticker string, date date")
    flow = spark.createDataFrame([("A", day[1], 100), ("A", day[3], -30), ("B", day[0], 5)], "ticker string, trade_date date, net_shares long")
    found = net_insider_transactions(bars, flow).orderBy("date").collect()
    assert [(r["net_insider_shares"], r["net_insider_change"]) for r in found] == [(0, None), (100, 100), (100, 0), (-30, -130)]
