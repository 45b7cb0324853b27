"""Exact percentage shares.

A share is ``100 * part / whole`` rounded half-up to one decimal.  It is
computed in integer tenths, so no binary or decimal intermediate rounding
can move a value across a half-way point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor division of non-negative longs."""
    return ((n - F.pmod(n, d)) / d).cast("long")


def share_tenths(part: Column, whole: Column) -> Column:
    """round_half_up(1000 * part / whole) as a long; null when whole is 0."""
    p = part.cast("long")
    w = whole.cast("long")
    return F.when(w > 0, _floor_div(p * 2000 + w, w * 2))


def share_pct(part: Column, whole: Column) -> Column:
    """The share as a double with one decimal, e.g. 33.3."""
    return share_tenths(part, whole) / F.lit(10.0)


def tenths_text(t: Column) -> Column:
    """Tenths printed with exactly one decimal: 0 -> '0.0', 1000 -> '100.0'."""
    return F.concat(_floor_div(t, F.lit(10)).cast("string"), F.lit("."),
                    F.pmod(t, F.lit(10)).cast("string"))
