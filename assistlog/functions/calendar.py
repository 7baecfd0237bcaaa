"""UTC calendar fields computed from epoch microseconds.

The arithmetic does not depend on the session time zone, so a job gives the same days,
hours and weekdays whatever ``spark.sql.session.timeZone`` says.  All of it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assistlog.schema import WEEKDAYS

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def _epoch_day(ts: Column | str) -> Column:
    return _floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)


def utc_day(ts: Column | str) -> Column:
    """Midnight UTC of ``ts``, as a timestamp."""
    return F.timestamp_micros(_epoch_day(ts) * F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(_epoch_day(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23, as a bigint."""
    return _floor_div(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR)


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, rounded down."""
    return _floor_div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), 1_000_000)


def utc_weekday(ts: Column | str) -> Column:
    """Full English weekday name of the UTC day of ``ts``.  1970-01-01 was a Thursday."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    index = F.pmod(_epoch_day(ts) + F.lit(3), F.lit(7)).cast("int")
    return F.element_at(names, index + F.lit(1))


def weekday_order(name: Column | str) -> Column:
    """Monday = 1 to Sunday = 7 for a full English weekday name; NULL for anything else."""
    name = _col(name)
    expr = None
    for i, n in enumerate(WEEKDAYS, start=1):
        expr = (F.when(name == n, F.lit(i)) if expr is None else expr.when(name == n, F.lit(i)))
    return expr.cast("long")
