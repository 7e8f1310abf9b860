"""Date and time arithmetic on TIMESTAMP_NTZ columns.

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` use the session time zone and give wrong
results around DST transitions. This module uses only interval arithmetic, which is unaffected.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_sub,
    expr,
    hour,
    lit,
    unix_micros,
    weekday,
    when,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Feed timestamps use YYYY-MM-DDTHH:MM. A cast alone would accept many other formats.
_FEED_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def parse_feed_time(text: Column) -> Column:
    """Parse a feed timestamp string, returning null if the format, date or time is invalid."""
    return when(text.rlike(_FEED_TIME), text.try_cast("timestamp_ntz"))


def whole_periods(start: Column, end: Column, period: timedelta) -> Column:
    """Count the complete periods between ``start`` and ``end``."""
    return call_function("div", end - start, lit(period))


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the fixed-length period that contains a timestamp."""
    return whole_periods(expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'"), timestamp, period)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + unix_micros(timestamp) * lit(MICROSECOND)


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + hour(timestamp) * lit(HOUR)


def start_of_week(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def forecast_day() -> Column:
    """Return the date of the forecast hour as ``day``, distinct from the run date ``ds``."""
    return col("time").cast("date").alias("day")
