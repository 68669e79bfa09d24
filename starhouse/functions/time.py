"""Time expressions. All results are in UTC and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day, month, year, hour and minute of a `d/M/yyyy H:mm` text; anything after the
# minutes is ignored.
_DAY_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})"


def epoch_seconds(col: str | Column, dtype: T.DataType) -> Column:
    """Whole seconds since 1970-01-01 UTC of a date or timestamp column.

    A zone-less timestamp is read as UTC wall-clock time; an instant is exact."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_timestamp(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_seconds(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("bigint") * F.lit(86400)
    raise TypeError(f"expected a date or timestamp column, got {dtype.simpleString()}")


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def hour_epoch(day_seconds: Column, hour: str | Column) -> Column:
    """Epoch of a day plus a whole number of hours (3,600 s each, no daylight saving)."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return day_seconds + F.lit(3600) * h.cast("bigint")


def text_epoch(text: Column) -> Column:
    """Epoch seconds of a ``d/M/yyyy H:mm`` text read as UTC, or null when unreadable.

    Day, month, hour and minute may have one or two digits and the year four;
    characters after the minutes are ignored. Invalid dates or times give null.
    One regular expression finds the readable prefix; the numbers are then cut at
    the separators."""
    prefix = F.regexp_extract(text, _DAY_TIME, 0)
    parts = F.split(prefix, "[/ :]")
    day, month, year, hour, minute = [F.get(parts, i).try_cast("int") for i in range(5)]
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.unix_timestamp(ts)
