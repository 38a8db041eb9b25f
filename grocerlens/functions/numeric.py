"""Exact decimal arithmetic shared by every report.

Money columns are ``decimal(10,2)`` and stay decimal end to end: a Python
float anywhere in an expression would silently turn it into a double.  Every
mean or ratio in a report is the exact quotient rounded once, half away from
zero.  Spark's ``avg`` already rounds to the input scale plus four, and its
decimal division rounds to whatever scale the result type leaves, so rounding
that again can land on the wrong side of a ``.5``; :func:`exact_ratio` avoids
both by working on the integer quotient and remainder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: int | str | Decimal) -> Column:
    """A decimal literal, so arithmetic stays in exact decimals."""
    return F.lit(Decimal(value))


def _unit(places: int) -> Column:
    return F.lit(Decimal(1).scaleb(-places))


def exact_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Computed exactly: with ``a = |num|`` and ``b = |den|`` the rounded magnitude
    is ``floor((2 * a * 10^places + b) / (2 * b))``, taken as the difference of
    the dividend and its remainder divided by ``2b`` (a whole number, so the
    decimal division cannot round).  NULL when ``den`` is 0 or either side is
    NULL.  The result type is ``decimal(38, places)``.
    """
    a = F.abs(num)
    b = F.abs(den)
    x = a * dec(2 * 10**places) + b
    y = b * dec(2)
    whole = ((x - x % y) / y).cast(f"decimal({37 - max(places, 1)},0)")
    magnitude = whole * _unit(places) if places > 0 else whole
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed).cast(f"decimal(38,{places})")


def rounded(col: Column, places: int) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round``) and type it ``decimal(38, places)``."""
    return F.round(col, places).cast(f"decimal(38,{places})")


def rounded_sum(col: str | Column, places: int) -> Column:
    """``rN`` of a sum; NULL when every value is NULL."""
    return rounded(F.sum(col), places)


def rounded_mean(col: str | Column, places: int) -> Column:
    """``rN`` of the mean of the non-NULL values; NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_ratio(F.sum(c), F.count(c), places)


def profit_margin(profit: Column | None = None, sales: Column | None = None) -> Column:
    """Profit as a percentage of sales, rounded half away from zero to 4 places.

    NULL when either input is NULL or sales is 0.  Multiplying before dividing
    and widening the divisor keeps 23 decimals in the quotient, far more than
    any ratio of two ``decimal(10,2)`` values needs to round correctly at 4.
    """
    profit = F.col("profit") if profit is None else profit
    sales = F.col("sales") if sales is None else sales
    quotient = F.try_divide(profit * 100, sales.cast("decimal(20,2)"))
    return F.round(quotient, 4).cast("decimal(16,4)")


def discount_tier(discount: Column | None = None) -> Column:
    """The discount tier ``floor(discount * 10) / 10`` as an exact one-place decimal (0.0, 0.1, ...)."""
    discount = F.col("discount") if discount is None else discount
    return (F.floor(discount * 10) * dec("0.1")).cast("decimal(38,1)")
