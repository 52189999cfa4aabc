"""Fundamental ratios per annual period and per daily bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import safe_divide, snake_case
from ..operators import fundamentals as fu
from ..operators import indicators as ind
from ..operators import statements as st_ops
from ..operators import timeline
from .panel import PANEL_COLUMNS, curated_statements, daily_bars, landed_panel_bars

PERIOD_KEYS = ["ticker", "period_end"]
BAR_KEYS = ["ticker", "date"]


def annual_periods(spark: SparkSession, root: str) -> DataFrame:
    """The annual wide table: one row per ticker and fiscal period."""
    return st_ops.annual_wide(curated_statements(spark, root))


def _period_job(formulas):
    def job(spark: SparkSession, root: str) -> DataFrame:
        wide = annual_periods(spark, root)
        cols = formulas(fu.wide_getter)
        return wide.select(*PERIOD_KEYS, *[c.alias(n) for n, c in cols.items()])
    job.__doc__ = f"Annual-period ratios: {formulas.__name__}."
    return job


per_share_metrics_job = _period_job(fu.per_share)
margins_by_period_job = _period_job(fu.margins)
liquidity_ratios_job = _period_job(fu.liquidity)
return_ratios_job = _period_job(fu.returns)
cash_flow_ratios_job = _period_job(fu.cash_flow)
expense_totals_job = _period_job(fu.expense_totals)
altman_z_score_job = _period_job(fu.altman_z)


def leverage_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    wide = annual_periods(spark, root)
    cols = fu.leverage(fu.wide_getter)
    return wide.select(*PERIOD_KEYS, *[c.alias(n) for n, c in cols.items()])


def bars_with_values(spark: SparkSession, root: str, *bar_cols: str) -> DataFrame:
    """Daily bars (selected columns) with their carried statement values."""
    bars = daily_bars(spark, root).select("ticker", "date", *bar_cols)
    return timeline.bars_with_statements(bars, curated_statements(spark, root))


def daily_valuation_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    df = bars_with_values(spark, root, "close")
    cols = fu.valuation(fu.map_getter)
    return df.select(*BAR_KEYS, *[c.alias(n) for n, c in cols.items()])


def dividend_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    df = bars_with_values(spark, root, "close", "dividends")
    cols = fu.dividend(fu.map_getter)
    return df.select(*BAR_KEYS, *[c.alias(n) for n, c in cols.items()])


def revenue_growth_sticky_job(spark: SparkSession, root: str) -> DataFrame:
    df = bars_with_values(spark, root)
    out = fu.sticky_growth(df, fu.map_getter("income_stmt", "Total Revenue"))
    return out.select(*BAR_KEYS, "revenue_growth_rate")


def period_growth_job(spark: SparkSession, root: str) -> DataFrame:
    df = bars_with_values(spark, root)
    out = fu.period_growth(df, {
        "revenue_yoy_growth": fu.map_getter("income_stmt", "Total Revenue"),
        "net_income_yoy_growth": fu.map_getter("income_stmt", "Net Income")})
    return out.select(*BAR_KEYS, "revenue_yoy_growth", "net_income_yoy_growth")


def piotroski_f_score_job(spark: SparkSession, root: str) -> DataFrame:
    df = bars_with_values(spark, root)
    out = fu.piotroski(df)
    return out.select(*BAR_KEYS, *fu.F_SCORE_FLAGS, "f_score")


def lagged_features_job(spark: SparkSession, root: str) -> DataFrame:
    df = bars_with_values(spark, root, "close")
    g = fu.map_getter
    df = df.select(
        *BAR_KEYS, "close",
        safe_divide(F.col("close"), safe_divide(g("income_stmt", "Net Income"),
                                                g("balance_sheet", "Share Issued"))).alias("pe_ratio"),
        safe_divide(g("balance_sheet", "Total Debt"), g("balance_sheet", "Common Stock Equity")).alias("debt_equity_ratio"),
        safe_divide(g("income_stmt", "Net Income"), g("balance_sheet", "Common Stock Equity")).alias("roe"))
    cols = ["close", "pe_ratio", "debt_equity_ratio", "roe"]
    out = ind.lag_features(df, cols)
    return out.select(*BAR_KEYS, *[f"{c}_lag_{k}" for c in cols for k in (1, 2, 3, 5, 10, 20)])


def with_items(bars: DataFrame, curated: DataFrame) -> DataFrame:
    """``panel_bars`` with a column for each line item that the formulas read.

    The items are looked up once per fiscal period, and the bars never carry
    the whole map of statement values.
    """
    items = [fu.map_getter(s, i).alias(snake_case(i)) for s, i in st_ops.FORMULA_ITEMS]
    per_period = timeline.matched_statement_values(bars, curated).select(*PERIOD_KEYS, *items)
    return bars.join(per_period, PERIOD_KEYS, "left")


def feature_frame(pn: DataFrame) -> DataFrame:
    """Every fundamental feature on the panel, as training and scoring use them.

    Ratios from the bar's line items (see ``with_items``), valuation from its
    close, growth rates and the F-score over the ticker's bars, plus the Altman
    Z-score.
    """
    g = fu.wide_getter
    cols = {}
    for block in (fu.per_share, fu.margins, fu.liquidity, fu.leverage, fu.returns,
                  fu.cash_flow, fu.expense_totals, fu.altman_z):
        cols.update(block(g))
    cols.update({k: v for k, v in fu.valuation(g).items() if k not in cols})
    cols.update({k: v for k, v in fu.dividend(g).items()})
    # the windows come first, while the rows are narrow
    df = fu.sticky_growth(pn, g("income_stmt", "Total Revenue"))
    df = fu.period_growth(df, {"revenue_yoy_growth": g("income_stmt", "Total Revenue"),
                               "net_income_yoy_growth": g("income_stmt", "Net Income")})
    df = fu.piotroski(df, g)
    over_bars = [c for c in df.columns if c not in pn.columns]
    return df.select(*[c for c in PANEL_COLUMNS if c in pn.columns], *[c.alias(n) for n, c in cols.items()], *over_bars)


def fundamental_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The panel keys with the full fundamental feature set."""
    df = feature_frame(with_items(landed_panel_bars(spark, root), curated_statements(spark, root)))
    return df.drop("open", "high", "low", "volume")
