"""Event-time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    format_string,
    lit,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

from eventlens.functions.numbers import floor_div

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add an exact duration, which may be negative, to ``ts``."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def time_bucket_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length ``width`` that contains ``ts``."""
    if width <= timedelta(0):
        raise ValueError(f"a time span must be positive, not {width}")
    return floor_div(unix_micros(ts), to_micros(width))


def bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket_index`."""
    return timestamp_micros(bucket_index * to_micros(width))


def window_start(ts: Column | str, size: timedelta) -> Column:
    """Return the start of the tumbling window ``[start, end)`` that contains ``ts``."""
    return bucket_start(time_bucket_index(ts, size), size)


def window_end(ts: Column | str, size: timedelta) -> Column:
    """Return the end of the tumbling window ``[start, end)`` that contains ``ts``."""
    return bucket_start(time_bucket_index(ts, size) + 1, size)


def epoch_seconds(ts: Column | str) -> Column:
    """Convert ``ts`` to whole seconds since the epoch, rounding down."""
    return time_bucket_index(ts, SECOND)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket_index(ts, HOUR), lit(24))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss.S`` in UTC."""
    day = utc_day(ts)
    return format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%d",
        year(day),
        month(day),
        dayofmonth(day),
        utc_hour(ts),
        pmod(time_bucket_index(ts, MINUTE), lit(60)),
        pmod(time_bucket_index(ts, SECOND), lit(60)),
        pmod(time_bucket_index(ts, SECOND / 10), lit(10)),
    )
