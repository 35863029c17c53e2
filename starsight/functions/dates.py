"""Calendar expressions.

Differences count calendar boundaries crossed, not completed periods:
31 December to 1 January is one year and one month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | _dt.date) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, _dt.date):
        return F.lit(c)
    return c


def year_diff(start: Column | str | _dt.date, end: Column | str | _dt.date) -> Column:
    """Calendar years crossed from ``start`` to ``end`` (int)."""
    return F.year(_col(end)) - F.year(_col(start))


def month_diff(start: Column | str | _dt.date, end: Column | str | _dt.date) -> Column:
    """Calendar months crossed from ``start`` to ``end`` (int)."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def year_start(d: Column | str) -> Column:
    """1 January of the date's year, as a date."""
    return F.trunc(_col(d), "year")


def year_text(d: Column | str) -> Column:
    """Four-digit year as text, such as '2021'."""
    return F.date_format(_col(d), "yyyy")


def month_name(d: Column | str) -> Column:
    """Full English month name, such as 'March'."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, such as 'Saturday'."""
    return F.date_format(_col(d), "EEEE")
