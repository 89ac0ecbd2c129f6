"""Report-period filters on a date column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.times import month_after


def month_to_date_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Last day of the previous month through ``as_of``."""
    return as_of.replace(day=1) - dt.timedelta(days=1), as_of


def window_month_to_date(df: DataFrame, as_of: dt.date, day: str = "day") -> DataFrame:
    """Rows from the last day of the previous month through ``as_of``, inclusive."""
    start, end = month_to_date_bounds(as_of)
    return df.filter(F.col(day).between(F.lit(start), F.lit(end)))


def window_two_months(df: DataFrame, as_of: dt.date, day: str = "day") -> DataFrame:
    """All of the previous and the current calendar month, with no cut at ``as_of``."""
    start, end = month_after(as_of, -1), month_after(as_of, 1)
    return df.filter((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end)))


def window_trailing_days(df: DataFrame, as_of: dt.date, n: int = 60, day: str = "day") -> DataFrame:
    """``as_of - n`` through ``as_of``: n + 1 dates."""
    return df.filter(F.col(day).between(F.lit(as_of - dt.timedelta(days=n)), F.lit(as_of)))


def window_previous_month(df: DataFrame, as_of: dt.date, day: str = "day", match_year: bool = True) -> DataFrame:
    """Rows of the month before ``as_of``'s month.

    ``match_year=False`` compares only the month number, as a month-number filter
    that ignores the year would.
    """
    start, end = month_after(as_of, -1), as_of.replace(day=1)
    if match_year:
        return df.filter((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end)))
    return df.filter(F.month(day) == F.lit(start.month))


def window_closed_months(df: DataFrame, as_of: dt.date, day: str = "day", match_year: bool = True) -> DataFrame:
    """Rows before ``as_of``'s month (or, ignoring the year, of any other month number)."""
    if match_year:
        return df.filter(F.col(day) < F.lit(as_of.replace(day=1)))
    return df.filter(F.month(day) != F.lit(as_of.month))
