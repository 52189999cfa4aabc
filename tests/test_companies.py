"""Company jobs: worked values on small made-up rows, and laws on the sample tables."""

import datetime as dt

import pytest

from marketloom.operators import insider
from marketloom.plans import companies, panel
from marketloom.session import table_dir
from marketloom.sources import landing

from .conftest import data_dir


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def day(text):
    return dt.date.fromisoformat(text)


def near(*values):
    return tuple(pytest.approx(v) if isinstance(v, float) else v for v in values)


def test_net_flow_signs_sales_and_skips_awards(spark):
    d, e = day("2023-03-01"), day("2023-03-02")
    trades = spark.createDataFrame([
        ("A", d, "X", "Purchase at price 1.00 per share.", 100, 100.0), ("A", d, "Y", "  SALE at price 1.00 per share.", 30, 30.0),
        ("A", d, None, "Stock Award(Grant)", 50, None), ("A", d, "Z", "Purchase at price 2.00", None, 7.0), ("A", e, "X", None, 5, None),
        ("A", e, "X", "", 5, None), ("A", e, "X", "Salesman's gift", 5, None),
    ], "ticker string, trade_date date, insider string, transaction string, shares bigint, value double")
    assert rows(insider.net_flow(trades), "trade_date") == [("A", d, 70, 180, 137.0, 3), ("A", e, 0, 15, 0.0, 3)]


def test_growth_does_not_bridge_a_missing_year(spark):
    wide = spark.createDataFrame([
        ("A", day("2018-12-31"), 100.0, -10.0), ("A", day("2019-12-31"), 110.0, 5.0), ("A", day("2020-12-31"), None, 0.0),
        ("A", day("2021-12-31"), 121.0, 3.0), ("A", day("2023-12-31"), 130.0, 4.0), ("B", day("2020-12-31"), 1.0, 1.0),
    ], "ticker string, period_end date, total_revenue double, net_income double")
    assert rows(companies.statement_growth(wide), "ticker", "period_end") == [
        ("A", day("2018-12-31"), None, None, None),
        near("A", day("2019-12-31"), day("2018-12-31"), 0.1, -1.5),
        ("A", day("2020-12-31"), day("2019-12-31"), None, -1.0),
        ("A", day("2021-12-31"), day("2020-12-31"), None, None),
        ("A", day("2023-12-31"), None, None, None),
        ("B", day("2020-12-31"), None, None, None)]


def test_trailing_year_needs_four_quarters_in_a_row(spark):
    ends = ["2022-03-31", "2022-06-30", "2022-09-30", "2022-12-31", "2023-03-31", "2023-09-30"]
    items = [("A", "income_stmt", "quarterly", day(e), "Total Revenue", 10.0 * (i + 1)) for i, e in enumerate(ends)]
    items += [("A", "cashflow", "quarterly", day(e), "Free Cash Flow", None if i == 0 else 1.0) for i, e in enumerate(ends)]
    items.append(("A", "income_stmt", "annual", day("2022-11-30"), "Total Revenue", 5.0))
    curated = spark.createDataFrame(items, "ticker string, statement string, frequency string, period_end date, item string, value double")
    found = companies.trailing_year(curated).select("period_end", "first_period_end", "total_revenue", "free_cash_flow", "ebitda")
    assert rows(found, "period_end") == [
        (day("2022-12-31"), day("2022-03-31"), 100.0, None, None), (day("2023-03-31"), day("2022-06-30"), 140.0, 4.0, None)]


def test_only_pence_are_converted(spark):
    bars = spark.createDataFrame([(t, 250.0) for t in "ABCD"], "ticker string, close double")
    listings = spark.createDataFrame([("A", "GBp"), ("A", "GBp"), ("B", "GBP"), ("C", None)], "ticker string, currency string")
    assert rows(companies.main_unit_price(bars, listings).select("ticker", "price"), "ticker") == [
        ("A", 2.5), ("B", 250.0), ("C", 250.0), ("D", None)]


def test_vendor_values_meet_the_latest_statement_of_their_year(spark):
    vendor = spark.createDataFrame([
        (1, "A", "Debt", 2022, "balance_sheet", "Total Debt", 50.0), (2, "A", "Debt", 2022, "balance_sheet", "Total Debt", 90.0),
        (2, "A", "Sales", 2022, "income_stmt", "Total Revenue", 7.0), (2, "A", "Debt", 2021, "balance_sheet", "Total Debt", 1.0),
        (2, "A", "None", 2022, None, None, None),
    ], "page_id bigint, ticker string, label string, year int, statement string, item string, canonical_value double")
    fetched = dt.datetime(2023, 1, 1)
    pages = spark.createDataFrame([(1, fetched), (2, fetched)], "page_id bigint, fetched_at timestamp")
    curated = spark.createDataFrame([
        ("A", "balance_sheet", "annual", day("2022-03-31"), "Total Debt", 3.0), ("A", "balance_sheet", "annual", day("2022-12-31"), "Total Debt", -100.0),
        ("A", "income_stmt", "annual", day("2022-12-31"), "Total Revenue", 0.0),
    ], "ticker string, statement string, frequency string, period_end date, item string, value double")
    assert rows(companies.reconcile(vendor, pages, curated), "label") == [
        near("A", "Debt", 2022, "balance_sheet", "Total Debt", 90.0, -100.0, 1.9),
        ("A", "Sales", 2022, "income_stmt", "Total Revenue", 7.0, 0.0, None)]


def test_reactions_start_after_the_announcement(spark):
    days = [day("2023-01-02") + dt.timedelta(i) for i in range(8)]
    bars = spark.createDataFrame([("A", d, c) for d, c in zip(days, [100.0, 110.0, 99.0, 99.0, 99.0, 99.0, 121.0, 1.0])],
                                 "ticker string, date date, close double")
    times = ["2023-01-02 07:00", "2023-01-03 07:00", "2023-01-03 16:30", "2023-01-09 16:29", "2023-01-09 18:00"]
    announced = spark.createDataFrame([("A", t, 1.0) for t in times] + [("B", times[0], None)], "ticker string, at string, surprise_pct double")
    announced = announced.selectExpr("ticker", "to_timestamp(at) as announced_at", "surprise_pct")
    nothing = (None, None, None, None)
    assert [r[3:] for r in rows(companies.reactions(announced, bars), "ticker", "announced_at")] == [
        nothing,  # no earlier bar to compare with
        near(days[0], days[1], 0.1, 0.1), near(days[1], days[2], -0.1, 1 / 99 - 1), near(days[6], days[7], 1 / 121 - 1, None),
        nothing, nothing]


KEYS = {
    companies.insider_net_flow_job: ["ticker", "trade_date"], companies.statement_period_growth_job: ["ticker", "period_end"],
    companies.trailing_f_score_job: ["ticker", "date"], companies.trailing_year_results_job: ["ticker", "period_end"],
    companies.valuation_in_main_units_job: ["ticker", "date"], companies.universe_bars_job: ["ticker", "date"],
    companies.reconcile_vendor_statements_job: ["ticker", "label", "year"], companies.earnings_reaction_job: ["ticker", "announced_at"],
}


@pytest.mark.parametrize("job", KEYS, ids=lambda j: j.__name__)
def test_keys_are_unique_on_messy_tables(spark, job):
    found = job(spark, data_dir("odd")).select(*KEYS[job]).collect()
    assert found and len(found) == len(set(found))


def test_universe_reports_companies_without_bars(spark):
    root = data_dir("sf0.001")
    found = {r[0] for r in companies.universe_bars_job(spark, root).select("ticker").distinct().collect()}
    missing = {r[0] for r in spark.read.parquet(table_dir(spark, root, "universe_without_bars")).collect()}
    listed = {r["ticker"] for r in companies.extract_index_tickers_job(spark, root).collect()}
    assert found | missing == listed and not found & missing


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_listing_is_compared_as_of_its_latest_bar(spark, name):
    root = data_dir(name)
    found = companies.compare_companies_job(spark, root).collect()
    listings = landing.read_listings(spark, root)
    assert len(found) == listings.count()
    latest = dict(panel.daily_bars(spark, root).groupBy("ticker").agg({"date": "max"}).collect())
    assert all(r["date"] == latest.get(r["ticker"]) for r in found)
    value = {(r["ticker"], r["date"]): r["pe_ratio"] for r in companies.valuation_in_main_units_job(spark, root).collect()}
    growth = {(r["ticker"], r["period_end"]): r["revenue_yoy_growth"] for r in companies.statement_period_growth_job(spark, root).collect()}
    for r in found:
        assert r["pe_ratio"] == value.get((r["ticker"], r["date"]))
        assert r["revenue_yoy_growth"] == growth.get((r["ticker"], r["period_end"]))
        assert (r["net_insider_shares_6m"] is None) == (r["date"] is None)
