"""Time functions for granule epochs, Unix seconds and calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds from 1970-01-01 to 1980-01-06, the epoch of granule time offsets.
GRANULE_EPOCH_SECONDS = 315964800


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_offset(seconds) -> Column:
    """Whole seconds since 1980-01-06 00:00:00 UTC as a timestamp (no leap seconds)."""
    return F.timestamp_seconds(_col(seconds).cast("long") + F.lit(GRANULE_EPOCH_SECONDS))


def unix_seconds_utc(ts) -> Column:
    """Unix seconds of a timestamp; a zone-less timestamp is read as UTC."""
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts).cast("timestamp_ntz")
    )


def repair_misread_offset(ts) -> Column:
    """Undo a time that holds seconds since 1980-01-06 misread as ms since 1970.

    The stored value's whole milliseconds since 1970 are the true seconds since
    the granule epoch.
    """
    millis = F.timestamp_diff(
        "MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts).cast("timestamp_ntz")
    )
    return from_epoch_offset(millis)


def month_start(year, month) -> Column:
    """First day of a calendar month as a date."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def month_index(year, month) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month)


def day_start(date) -> Column:
    """00:00:00 UTC of a date as a timestamp."""
    return F.to_timestamp(_col(date).cast("string"))


def day_end(date) -> Column:
    """23:59:59 UTC of a date as a timestamp, the end of a day-inclusive window."""
    return day_start(date) + F.expr("INTERVAL 86399 SECONDS")


def to_millis(ts) -> Column:
    """A timestamp truncated to millisecond precision."""
    return F.date_trunc("millisecond", _col(ts))


def from_unix_millis(n) -> Column:
    """Integer milliseconds since 1970 as a timestamp."""
    return F.timestamp_millis(_col(n).cast("long"))
