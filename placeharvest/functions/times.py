"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration. A day interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // _MICROSECOND)
