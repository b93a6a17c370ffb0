"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_PERIODS = "all"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index since the Unix epoch, for buckets of ``width`` (in whole seconds)."""
    return F.floor(F.unix_seconds(timestamp) / int(width.total_seconds()))


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp, in UTC."""
    return F.trunc(utc_day(timestamp), "week")


def explode_week_and_overall(week: Column) -> Column:
    """Explode each row into two: one with the week as a string and one with ``ALL_PERIODS`` for the overall rollup."""
    return F.explode(F.array(week.cast("string"), F.lit(ALL_PERIODS)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to a timestamp. Interval arithmetic would follow the session's daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))
