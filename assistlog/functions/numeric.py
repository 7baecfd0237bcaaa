"""Exact rounding of ratios of integers.

Report values are ratios rounded half away from zero to two places.  Rounding a floating
point quotient is off on ties such as 1.005, so the rounding is done in integer arithmetic
on the numerator and the denominator and only the result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, int):
        return F.lit(c)
    return c


def idiv(a: Column, b: Column) -> Column:
    """Integral division of longs, truncating toward zero."""
    return F.call_function("div", a, b)


def round_ratio(numerator: Column | str | int, denominator: Column | str | int, scale: int = 1) -> Column:
    """``round(scale * n / d, 2)`` with ties away from zero; NULL when ``d`` is 0 or NULL.

    Both inputs must be integral.  ``d`` is taken as positive (counts and sums of counts).
    """
    n = _col(numerator).cast("long") * F.lit(scale)
    d = _col(denominator).cast("long")
    hundredths = F.signum(n).cast("long") * idiv(F.lit(200) * F.abs(n) + d, F.lit(2) * d)
    return F.when(d != 0, hundredths / F.lit(100.0))


def pct(part: Column | str | int, whole: Column | str | int) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places; NULL when whole is 0."""
    return round_ratio(part, whole, scale=100)
