"""Column expressions shared by every job.

All arithmetic is null-safe: missing values are NULL (never NaN), divisions
by zero or non-finite results give NULL, and nothing throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..session import EXCHANGE_ZONE

INF = float("inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a finite, non-null number."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/-inf become NULL."""
    c = col_(c)
    return F.when(is_finite(c), c)


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """NULL or NaN."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is NULL or 0 or the result is not finite."""
    a, b = col_(a), col_(b)
    return finite_or_null(F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double"))))


def finite(expr: Column) -> Column:
    """Alias of finite_or_null for products and sums."""
    return finite_or_null(expr)


def exchange_date(ts: str | Column) -> Column:
    """Trading day of an instant: its calendar date in the exchange zone.

    Relies on the session zone being UTC (see ``session.prepare``).
    """
    return F.to_date(F.from_utc_timestamp(col_(ts), EXCHANGE_ZONE))


def exchange_day_end(d: str | Column) -> Column:
    """The instant of local midnight that ends date ``d`` in the exchange zone."""
    return F.to_utc_timestamp(F.date_add(col_(d), 1).cast("timestamp"), EXCHANGE_ZONE)


def snake_case(name: str) -> str:
    """'Total Revenue' -> 'total_revenue'."""
    out = []
    for ch in name.strip().lower():
        out.append(ch if ch.isalnum() else "_")
    s = "".join(out)
    while "__" in s:
        s = s.replace("__", "_")
    return s.strip("_")
