"""Guarded arithmetic for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, default=None) -> Column:
    """``numerator / denominator``, or ``default`` when the denominator is 0 or NULL."""
    q = F.try_divide(numerator, denominator)
    return q if default is None else F.coalesce(q, F.lit(default))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``), unlike Python's banker's rounding."""
    return F.round(c, digits)


def to_double_rounded(numerator: Column, denominator: Column, digits: int, scale: float = 100.0) -> Column:
    """``scale * numerator / denominator`` rounded half up, as DOUBLE; NULL on a zero denominator.

    The division is done in DECIMAL so that the rounding sees the exact
    quotient, and only the rounded result becomes a DOUBLE.
    """
    num = numerator.cast("decimal(38,6)") * F.lit(scale).cast("decimal(10,2)")
    q = F.try_divide(num, denominator.cast("decimal(38,6)"))
    return F.round(q, digits).cast("double")


def percent(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up to ``digits``, as DOUBLE.

    Both inputs may be counts or money with at most two decimals.  The
    quotient is taken in DECIMAL with 14 fraction digits and rounded once, so
    the result is the exact quotient rounded half up.  NULL when the
    denominator is 0 or NULL.
    """
    n = numerator.cast("decimal(20,2)") * F.lit(100)
    q = F.try_divide(n.cast("decimal(24,2)"), denominator.cast("decimal(20,2)"))
    return F.round(q, digits).cast("double")


def money_quotient(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``digits``, as DECIMAL(38, digits)."""
    q = F.try_divide(numerator.cast("decimal(24,2)"), denominator.cast("decimal(20,0)"))
    return F.round(q, digits).cast(f"decimal(38,{digits})")
