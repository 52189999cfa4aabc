"""SQL statements of what some jobs compute, for DuckDB over the landing tables
registered as views under their table names. Tests run them next to the
Spark jobs and compare results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# job name -> SQL file (beside the jobs, named for what it computes)
ORACLE_FILES = {
    "insider_trades_clean": "clean_trades.sql",
    "insider_daily_totals": "insider_daily_totals.sql",
    "category_codes": "category_codes.sql",
    "minimum_slice_pe": "minimum_slice_pe.sql",
    "altman_z_score": "altman_z_score.sql",
    "daily_valuation_ratios": "daily_valuation_ratios.sql",
    "rsi_14": "rsi_14.sql",
    "bollinger_bands": "bollinger_bands.sql",
    "piotroski_f_score": "piotroski_f_score.sql",
    "stochastic_oscillator": "stochastic_oscillator.sql",
    "average_true_range": "average_true_range.sql",
    "insider_crossover": "insider_crossover.sql",
    "lagged_features": "lagged_features.sql",
    "describe_numeric": "describe_numeric.sql",
    "feature_correlations": "feature_correlations.sql",
    "zscore_outlier_rows": "zscore_outlier_rows.sql",
    "diagnose_statement_columns": "diagnose_statement_columns.sql",
}


def oracle_queries() -> dict[str, str]:
    return {name: (SQL_DIR / f).read_text() for name, f in ORACLE_FILES.items()}
