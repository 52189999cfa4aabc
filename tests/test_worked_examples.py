"""Worked values on small rows built here (including NULLs and ties)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketloom.operators import fundamentals as fu
from marketloom.operators import indicators as ind
from marketloom.operators import timeline
from marketloom.plans import quality
from marketloom.plans.panel import insider_attached

D = dt.date(2023, 1, 1)


def day(n):
    return D + dt.timedelta(days=n - 1)


def bars(spark, closes, ticker="AAA.L", **extra):
    rows = []
    for i, c in enumerate(closes, start=1):
        row = {"ticker": ticker, "date": day(i), "close": float(c)}
        for k, vals in extra.items():
            v = vals[i - 1]
            row[k] = v if v is None or k == "volume" else float(v)
        rows.append(row)
    cols = ", ".join(["ticker string", "date date", "close double"]
                     + [f"{k} {'bigint' if k == 'volume' else 'double'}" for k in extra])
    return spark.createDataFrame([tuple(r.values()) for r in rows], cols)


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(xs):
    return [None if x is None else pytest.approx(x, rel=1e-6) for x in xs]


def test_asof_statements_carry_forward(spark):
    curated = spark.createDataFrame([
        ("AAA.L", "income_stmt", "annual", day(2), "a", 1.0),
        ("AAA.L", "income_stmt", "annual", day(2), "b", 5.0),
        ("AAA.L", "income_stmt", "annual", day(4), "a", 2.0),
        ("AAA.L", "income_stmt", "annual", day(4), "b", None),
    ], "ticker string, statement string, frequency string, period_end date, item string, value double")
    b = bars(spark, [1.0, 1.0, 1.0, 1.0]).select("ticker", "date")
    out = timeline.bars_with_statements(b, curated).orderBy("date").collect()
    a = [r["statement_values"].get("income_stmt:a") for r in out]
    bb = [r["statement_values"].get("income_stmt:b") for r in out]
    assert a == [None, 1.0, 1.0, 2.0]
    assert bb == [None, 5.0, 5.0, 5.0]
    assert [r["period_end"] for r in out] == [None, day(2), day(2), day(4)]


def test_unmatched_period_contributes_nothing(spark):
    curated = spark.createDataFrame([
        ("AAA.L", "income_stmt", "annual", day(1), "old", 7.0),
        ("AAA.L", "income_stmt", "annual", day(2), "a", 1.0),
    ], "ticker string, statement string, frequency string, period_end date, item string, value double")
    b = bars(spark, [1.0, 1.0, 1.0]).where(F.col("date") >= day(3)).select("ticker", "date")
    out = timeline.bars_with_statements(b, curated).collect()
    assert all("income_stmt:old" not in r["statement_values"] for r in out)


def test_insider_attach_and_running_totals(spark):
    b = bars(spark, [1.0, 1.0, 1.0, 1.0]).select("ticker", "date")
    days = spark.createDataFrame([("AAA.L", day(2), 100, 0.0, 1)],
                                 "ticker string, trade_date date, shares bigint, value double, transaction_count bigint")
    out = insider_attached(timeline.align_asof(b, insider_days=days))
    assert col(out, "insider_shares") == [0, 100, 100, 100]
    assert col(out, "insider_cumulative_shares") == [0, 100, 200, 300]


def test_rsi_three_bar_example(spark):
    df = ind.rsi(bars(spark, [10, 11, 13, 12, 12, 12, 12]), period=3)
    assert col(df, "rsi") == approx([None, None, 100.0, 75.0, 66.666667, 0.0, None])


def test_ema_span_three(spark):
    import pandas as pd
    assert list(ind._ema(pd.Series([10.0, 12.0, 14.0]), 3)) == [10.0, 11.0, 12.5]


def test_ema_macd_job_shape(spark):
    df = ind.ema_macd(bars(spark, [10.0, 12.0, 14.0]))
    assert col(df, "ema_12")[0] == 10.0
    assert col(df, "macd")[0] == 0.0


def test_on_balance_volume(spark):
    df = ind.on_balance_volume(bars(spark, [10, 10, 9], volume=[5, 7, 3]))
    assert col(df, "obv") == [-5, 2, -1]


def test_on_balance_volume_fills_volume_and_keeps_leading_null(spark):
    df = ind.on_balance_volume(bars(spark, [10, 11, 12, 11], volume=[None, 4, None, 2]))
    assert col(df, "obv") == [None, 4, 8, 6]


def test_sticky_growth(spark):
    df = bars(spark, [1.0] * 5, rev=[100.0, 100.0, 110.0, 110.0, 99.0])
    out = fu.sticky_growth(df, F.col("rev"))
    assert col(out, "revenue_growth_rate") == approx([None, 0.0, 0.1, 0.1, -0.1])


def test_true_range_first_bar_and_atr(spark):
    df = bars(spark, [10.0, 11.0], high=[12.0, 13.0], low=[9.0, None])
    out = ind.average_true_range(df, n=2)
    assert col(out, "true_range") == approx([3.0, 4.0])
    assert col(out, "atr") == approx([None, 3.5])


def test_fraction_split_90_rows(spark):
    rows = [(f"T{i % 3}", day(i // 3 + 1)) for i in range(90)]
    pn = spark.createDataFrame(rows, "ticker string, date date")
    counts = {r["split"]: r["count"] for r in quality.fraction_split(pn).groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 13, "test": 15}


def test_fraction_split_order_is_date_then_ticker(spark):
    pn = spark.createDataFrame([("B", day(1)), ("A", day(1)), ("A", day(2))], "ticker string, date date")
    out = {(r["ticker"], r["date"]): r["split"] for r in quality.fraction_split(pn, 0.34, 0.34).collect()}
    assert out[("A", day(1))] == "train" and out[("B", day(1))] == "validation" and out[("A", day(2))] == "test"



def _getter(values, default=None, missing=None):
    def get(statement, item):
        v = None if item == missing else values.get(item, default)
        return F.lit(v).cast("double")
    return get


def test_expense_totals_all_null_is_zero(spark):
    df = spark.createDataFrame([(None,)], "x double")
    out = df.select(*[c.alias(n) for n, c in fu.expense_totals(lambda s, i: F.lit(None).cast("double")).items()])
    assert out.first().asDict() == {"operating_expenses": 0.0, "total_operating_expenses": 0.0}


def test_gross_margin_and_altman(spark):
    vals = {"Gross Profit": 48072.0, "Total Revenue": 210130.0}
    getter = _getter(vals)
    out = spark.range(1).select(fu.margins(getter)["gross_margin"].alias("g")).first()["g"]
    assert out == pytest.approx(0.228773, abs=1e-6)
    z = {"Current Assets": 30.0, "Current Liabilities": 10.0, "Retained Earnings": 30.0, "EBIT": 10.0,
         "Total Revenue": 150.0, "Total Assets": 100.0, "Common Stock Equity": 40.0,
         "Total Liabilities Net Minority Interest": 60.0}
    getter = _getter(z)
    assert spark.range(1).select(fu.altman_z(getter)["altman_z_score"].alias("z")).first()["z"] == \
        pytest.approx(2.89)


def test_altman_null_when_input_missing(spark):
    getter = _getter({}, default=1.0, missing="Retained Earnings")
    assert spark.range(1).select(fu.altman_z(getter)["altman_z_score"].alias("z")).first()["z"] is None


def test_f_score_single_bar_all_null_is_two(spark):
    df = spark.createDataFrame([("AAA.L", D, {})], "ticker string, date date, statement_values map<string,double>")
    assert fu.piotroski(df).first()["f_score"] == 2


def test_safe_divide_rules(spark):
    from marketloom.functions.expressions import safe_divide
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (float("inf"), 2.0), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [None, None, None, 1.5]
