"""Physical-plan checks: no Cartesian products or nested-loop joins, every
window over bars is partitioned, and Python runs only where it is needed."""

import re

import pytest

from marketloom.plans import fundamentals, panel, quality, scrape, snapshots

from .conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = {
    "minimum_slice_pe": (panel.minimum_slice_pe_job, False),
    "build_panel": (panel.panel, False),
    "daily_valuation_ratios": (fundamentals.daily_valuation_ratios_job, False),
    "piotroski_f_score": (fundamentals.piotroski_f_score_job, False),
    "insider_daily_attached": (panel.insider_daily_attached_job, False),
    "trailing_returns": (panel.trailing_returns_job, False),
    "per_share_metrics": (fundamentals.per_share_metrics_job, False),
    "incomplete_rows_by_ticker": (quality.incomplete_rows_by_ticker_job, False),
    "sample_per_ticker": (quality.sample_per_ticker_job, False),
    "ema_macd": (panel.ema_macd_job, True),
    "scrape_statement_cells": (scrape.scrape_statement_cells_job, True),
    "news_articles": (snapshots.news_articles_job, False),
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    job, python_allowed = JOBS[name]
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # Window [functions], [partition keys], [order keys]
            parts = re.findall(r"\[([^\]]*)\]", line)
            assert len(parts) >= 2 and parts[1].strip(), line
    has_python = any(n in plan for n in PYTHON_NODES)
    assert has_python == python_allowed, name


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = plan_of(scrape.statement_pages(spark, data_dir("sf0.001")).select("page_id"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(ticker)]" in plan
    assert "ReadSchema: struct<page_id:bigint,ticker:string,status:int>" in plan


@pytest.mark.parametrize("job", [quality.null_profile_job, quality.incomplete_rows_by_date_job, quality.rows_missing_column_job,
                                 quality.panel_summary_job, quality.date_split_job, quality.fraction_split_job,
                                 quality.sample_per_ticker_job, quality.sample_rows_job], ids=lambda j: j.__name__)
def test_audits_of_numbers_leave_the_statements_unread(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "price_bars.parquet" in plan and "statement_items" not in plan
