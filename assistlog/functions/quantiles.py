"""Exact quantiles from counted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def quantile_reached(group: Sequence[str], value: str, weight: str, percent: int) -> Column:
    """``value`` where at least ``percent`` of the group's weight lies at or below it, else NULL.

    The least of these is the group's discrete quantile.  Rows hold one value each with its ``weight``, so the sorted
    window sees distinct values and never single events.  Rows of weight 0 have no part in it."""
    whole = Window.partitionBy(*group)
    running = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below, total = F.sum(weight).over(running), F.sum(weight).over(whole)
    return F.when((F.col(weight) > 0) & (below * 100 >= total * percent), F.col(value))
