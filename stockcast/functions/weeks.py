"""Week arithmetic: Monday buckets, calendar parts and week ranges.

Sales are bucketed by the Monday that starts their ISO week. The original
workbook flow paired the *calendar* year with the *ISO* week number, which
moves a few New Year days by a whole year; ``calendar_week_start`` keeps that
bucket available for comparison with old reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(d: Column | str) -> tuple[Column, Column, Column]:
    """Calendar year, ISO week number (1-53) and month of a date or timestamp."""
    day = F.to_date(_col(d))
    return F.year(day), F.weekofyear(day), F.month(day)


def iso_week_start(d: Column | str) -> Column:
    """Monday of the ISO week containing ``d`` (date of the timestamp, no zone shift)."""
    return F.trunc(F.to_date(_col(d)), "week")


def calendar_week_start(d: Column | str) -> Column:
    """Monday on or before 4 January of the calendar year, plus ``7 * (iso_week - 1)`` days.

    2024-12-30 gives 2024-01-01 and 2021-01-01 gives 2022-01-03.
    """
    day = F.to_date(_col(d))
    jan4 = F.make_date(F.year(day), F.lit(1), F.lit(4))
    return F.date_add(F.trunc(jan4, "week"), (F.weekofyear(day) - 1) * 7)


def week_start(d: Column | str, year: str = "iso") -> Column:
    """Week bucket of ``d``: ``year="iso"`` (default) or ``year="calendar"``."""
    if year == "iso":
        return iso_week_start(d)
    if year == "calendar":
        return calendar_week_start(d)
    raise ValueError(f"year must be 'iso' or 'calendar', not {year!r}")


def add_weeks(week: Column | str, n: Column | int) -> Column:
    """``week`` moved by ``n`` whole weeks (negative moves back)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.date_add(_col(week), n_col * 7)


def mondays(first: Column | str, last: Column | str) -> Column:
    """Array of every Monday from ``first`` to ``last`` inclusive; empty when last < first."""
    lo, hi = _col(first), _col(last)
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).otherwise(F.array().cast("array<date>"))
