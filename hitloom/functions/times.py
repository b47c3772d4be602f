"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_replace,
    rtrim,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from hitloom.functions.columns import null_to_zero

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 with a full date, with or without separators; a space may replace the T. The groups are
# year, month, day, hour, minute, second and fraction, and the offset's sign, hours and minutes.
ISO_TIME_PATTERN = (
    r"\A(?=[0-9]{8}|....-..-)(?!0000)([0-9]{4})-?([0-9]{2})-?([0-9]{2})"
    r"(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(?:Z|([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?)?\z"
)
# Fast path for the most common format, which needs one regex match and no offset arithmetic.
_PLAIN_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string in whole seconds, for windows, watermarks and triggers."""
    return f"{duration // timedelta(seconds=1)} seconds"


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def intervals_between(start: Column, end: Column, interval: timedelta) -> Column:
    """Count the whole intervals from ``start`` to ``end``, truncating towards zero."""
    return call_function("div", end - start, lit(interval))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return intervals_between(_epoch(), timestamp, timedelta(microseconds=1))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's zoned ``timestamp``, the only type that supports watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a zoned ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return _epoch() + unix_micros(instant) * lit(timedelta(microseconds=1))


def start_of_day(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return window(timestamp, format_duration(duration)).start


def to_utc(local_time: Column, offset_minutes: Column) -> Column:
    """Convert a local time to UTC by subtracting its offset. A null offset leaves it unchanged."""
    return local_time - null_to_zero(offset_minutes) * lit(timedelta(minutes=1))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, converting to UTC if it has an offset. Returns null for any other text.

    A plain cast is too permissive: it parses ``2024`` as a year and can assign today's date to a time-only string.
    """
    normalized_text = regexp_replace(text, ISO_TIME_PATTERN, "$1-$2-$3 $4:$5:$6.$7")
    local_time = rtrim(normalized_text, lit(" :.")).try_cast("timestamp_ntz")
    hours = regexp_replace(text, ISO_TIME_PATTERN, r"$8\0$9").cast("int")
    minutes = regexp_replace(text, ISO_TIME_PATTERN, r"$8\0$10").cast("int")
    fast_path = when(text.rlike(_PLAIN_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return fast_path.when(
        text.rlike(ISO_TIME_PATTERN), to_utc(local_time, hours * 60 + minutes)
    )
