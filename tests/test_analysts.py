"""The analyst scorecard on small made-up rows and on the sample tables."""

import datetime as dt

import pytest

from marketloom.plans import analysts
from marketloom.sources import landing

from .conftest import data_dir


def test_scorecard_of_worked_rows(spark):
    listings = spark.createDataFrame([("A", " Alpha "), ("B", "Beta")], "ticker string, company_name string")
    ratings = spark.createDataFrame([("A", "0m", 1, None, 3, 0, 0), ("A", "-3m", 0, 2, 0, 0, 0), ("A", "-1m", 0, 0, 0, 0, 9), ("B", "0m", 0, 0, 0, 0, None)],
                                    "ticker string, period string, strong_buy long, buy long, hold long, sell long, strong_sell long")
    targets = spark.createDataFrame([("A", 12.0)], "ticker string, mean double")
    estimates = spark.createDataFrame([("A", "+1y", 0.2), ("A", "0y", 0.9)], "ticker string, horizon string, growth double")
    earnings = spark.createDataFrame([("A", True, 0.1), ("A", True, 0.0), ("A", True, None), ("A", False, 0.5)], "ticker string, reported boolean, surprise_pct double")
    bars = spark.createDataFrame([("A", dt.date(2023, 3, 7), 10.0), ("A", dt.date(2023, 3, 6), 99.0)], "ticker string, date date, close double")
    a, b = sorted(map(tuple, analysts.scorecard(listings, ratings, targets, estimates, earnings, bars).collect()))
    assert a == ("A", " Alpha ", 2.5, 0.5, pytest.approx(0.2), 0.2, 2, 0.5)
    assert b == ("B", "Beta", None, None, None, None, 0, None)


def test_every_listing_has_one_row(spark):
    root = data_dir("sf0.001")
    found = analysts.analyst_scorecard_job(spark, root).collect()
    assert sorted(r["ticker"] for r in found) == sorted(r["ticker"] for r in landing.read_listings(spark, root).collect())
    assert any(r["rating"] for r in found) and all(r["rating"] is None or 1 <= r["rating"] <= 5 for r in found)
