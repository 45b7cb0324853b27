"""Parsing of the watch log's hour strings.

``utc_time`` is ``yyyy-MM-dd-HH`` in UTC.  Parsing works on the date and hour
parts separately with date and integer arithmetic, so the result does not
depend on the session time zone, and a local offset is a plain number of
hours (the service's clock is a fixed offset, not a zone with daylight time).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_HOUR_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def utc_date(c: Column) -> Column:
    """The UTC date, or null when the date part is no real calendar date.

    Uses the fast ISO cast rather than a pattern formatter; the cast is
    lenient about digit counts, so callers pair it with ``is_utc_hour``,
    which checks the exact shape first.
    """
    return F.substring(c, 1, 10).try_cast("date")


def utc_hour(c: Column) -> Column:
    return F.substring(c, 12, 2).try_cast("int")


def is_utc_hour(c: Column) -> Column:
    """Exactly ``yyyy-MM-dd-HH`` naming a real date and an hour 00-23."""
    return F.coalesce(
        c.rlike(UTC_HOUR_RE) & utc_date(c).isNotNull() & (utc_hour(c) <= 23),
        F.lit(False),
    )


def local_date(c: Column, offset_hours: int) -> Column:
    return F.date_add(utc_date(c), F.floor((utc_hour(c) + offset_hours) / 24).cast("int"))


def local_hour(c: Column, offset_hours: int) -> Column:
    return F.pmod(utc_hour(c) + offset_hours, F.lit(24))


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(d) + 1


def utc_bounds(as_of: _dt.date, days: int, offset_hours: int) -> tuple[str, str]:
    """Text bounds on ``utc_time`` covering local dates as_of - days .. as_of.

    Well-formed hour strings sort as text, so these bounds are a superset
    filter the Parquet reader can apply to row groups before parsing.
    """
    start = _dt.datetime.combine(as_of - _dt.timedelta(days=days), _dt.time()) \
        - _dt.timedelta(hours=offset_hours)
    end = _dt.datetime.combine(as_of, _dt.time(23)) - _dt.timedelta(hours=offset_hours)
    return start.strftime("%Y-%m-%d-%H"), end.strftime("%Y-%m-%d-%H")


def whole_years(birth: Column, on: Column) -> Column:
    """Completed years from ``birth`` to ``on``.

    A birthday counts on its day; a 29 February birthday counts on 1 March
    in other years, because (2, 28) still sorts before (2, 29).
    """
    before = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return F.year(on) - F.year(birth) - F.when(before, 1).otherwise(0)
