"""Date cut-offs.

Three meanings of "recent" coexist and are kept apart:
  * trailing days   - from as_of minus N days through as_of, both included
  * calendar months - from as_of minus N calendar months through as_of
  * whole months    - the N months ending at the reference month (yyyyMM)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str | None) -> dt.date:
    """Coerce a run parameter to a date; None means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with end-of-month clamping (as Spark's add_months)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = _last_day(year, month)
    return dt.date(year, month, min(day.day, last))


def _last_day(year: int, month: int) -> int:
    nxt = dt.date(year + (month // 12), month % 12 + 1, 1)
    return (nxt - dt.timedelta(days=1)).day


def month_start(year_month: int) -> dt.date:
    return dt.date(year_month // 100, year_month % 100, 1)


def month_end(year_month: int) -> dt.date:
    y, m = divmod(year_month, 100)
    return dt.date(y, m, _last_day(y, m))


def shift_month(year_month: int, months: int) -> int:
    """yyyyMM plus a number of months, across year ends."""
    d = add_months(month_start(year_month), months)
    return d.year * 100 + d.month


def previous_month(day: dt.date) -> int:
    """The month before `day`, as yyyyMM."""
    d = add_months(dt.date(day.year, day.month, 1), -1)
    return d.year * 100 + d.month


def days_back(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=days)


def year_month(c: Column | str) -> Column:
    """yyyyMM of a date column, as an int."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) * 100 + F.month(col)).cast("int")


def between_dates(c: Column | str, lo: dt.date | None, hi: dt.date | None) -> Column:
    """lo <= c <= hi with either bound optional (date literals, so Parquet can skip)."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    return cond
