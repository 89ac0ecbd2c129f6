"""Time Column helpers that never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Shape of the event log's text time: 'Fri Jan 5 03:04:05 UTC 2024'.
EVENT_TIME_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC [0-9]{4}$"
# The weekday is cut off before parsing; the zone name is parsed, so the instant is exact.
EVENT_TIME_PATTERN = "MMM d HH:mm:ss z yyyy"


def parse_event_time(text: Column) -> Column:
    """Instant written as 'Www Mmm d HH:mm:ss UTC yyyy'; NULL for any other text."""
    parsed = F.try_to_timestamp(F.substring(text, 5, 64), F.lit(EVENT_TIME_PATTERN))
    return F.when(text.rlike(EVENT_TIME_SHAPE), parsed)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def local_day(ts: Column, tz: str) -> Column:
    """Calendar date of a timestamp in time zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT"):
        return utc_day(ts)
    return utc_day(F.from_utc_timestamp(ts, tz))


def utc_timestamp(value: dt.datetime) -> Column:
    """Literal instant (a timezone-aware datetime) as a TIMESTAMP column."""
    if value.tzinfo is None:
        raise ValueError("pass a timezone-aware datetime")
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month").cast("date")


def month_label(month: Column) -> Column:
    """'2024_January' style label of a month."""
    return F.date_format(month, "yyyy_MMMM")


def month_after(as_of: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``as_of``."""
    index = as_of.year * 12 + (as_of.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
