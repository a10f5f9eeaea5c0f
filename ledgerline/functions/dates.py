"""Month arithmetic on DATE columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a date (stays a DATE, unlike ``date_trunc``)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def month_index(col: Column | str) -> Column:
    """Months since year 0, so consecutive months differ by exactly one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def months_between_starts(earlier: Column, later: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (negative if before)."""
    return (month_index(later) - month_index(earlier)).cast("int")


def month_sequence(lo: Column, hi: Column) -> Column:
    """Array of month starts from ``lo`` to ``hi`` inclusive; NULL when the range is empty.

    ``sequence`` throws on inverted bounds with a positive step, so the guard
    is needed; a NULL array explodes to no rows.
    """
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))


def date_literal(value: dt.date | str | Column | None) -> Column:
    """A DATE literal; ``None`` means the session's current date.

    A Column (e.g. a scalar subquery) is passed through unchanged.
    """
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
