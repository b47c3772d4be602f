"""The combined access-log format as native expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    find_in_set,
    get,
    lit,
    nullif,
    overlay,
    struct,
    substring,
    transform,
    when,
)

from hitloom.functions.columns import let, alias_columns
from hitloom.functions.text import ascii_lower, capture_groups, rewrite_start
from hitloom.functions.times import parse_iso_time

# The start of a log line, and the names of its groups. Anything after the agent is ignored.
LINE_PATTERN = r'(\S+) - - \[(.*?)\] "(?:(\S+) (\S+) (\S+))?" ([0-9]{3}) ([0-9]+|-) "(.*?)" "([^"\n]*)"'
LINE_GROUPS = (
    "ip",
    "time",
    "method",
    "url",
    "protocol",
    "status",
    "bytes",
    "referrer",
    "user_agent",
)

# The same with any identity and user, any request, and perhaps nothing after the size. Its groups are the
# address, time, request, status, size, both headers together, referrer and agent.
LENIENT_PATTERN = r'(\S+) \S+ \S+ \[(.*?)\] "(.*?)" ([0-9]{3}) ([0-9]+|-)( "(.*?)" "(.*?)"|(?![\s\S]))'
REQUEST_PATTERN = r"(\S+) (\S+) (\S+)$"

# The bracketed time, as in 29/Feb/2024:23:12:06 +0330. Padding is optional, and so is the offset,
# which is at most 18 hours.
CLOCK_PATTERN = r"\s*([0-9]{1,2})/([A-Za-z]{3})/(?!0000)([0-9]{4}):([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?!\S)"
OFFSET_PATTERN = r"\s+(?<offset>[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800))(?!\S)"
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# What stands for method, URL and protocol of an empty request, and for an absent size or header.
NO_REQUEST = "NULL"
MISSING_VALUE = "-"


def split_line(line: Column, *, strip: bool = True) -> Column:
    """The raw parts of a log line, as an array in the order of ``LINE_GROUPS``.

    With ``strip``, white space before the line is skipped. That after it is ignored like any other rest.
    """
    return capture_groups(line, rf"\s*{LINE_PATTERN}" if strip else LINE_PATTERN)


def split_line_lenient(stripped_line: Column) -> Column:
    """:func:`split_line` by ``LENIENT_PATTERN``. A request that isn't three words is empty, absent headers are null."""

    def arrange(groups: Column) -> Column:
        ip, time, request, status, size, headers, referrer, agent = (
            get(groups, place) for place in range(8)
        )
        present = (when(headers != "", header) for header in (referrer, agent))
        return concat(
            array(ip, time),
            capture_groups(request, REQUEST_PATTERN),
            array(status, size, *present),
        )

    return let(capture_groups(stripped_line, LENIENT_PATTERN), arrange)


def _get_part(parts: Column, name: str) -> Column:
    return get(parts, LINE_GROUPS.index(name))


def is_well_formed(parts: Column) -> Column:
    """Whether the line matched the format; null for a null line."""
    return _get_part(parts, "ip") != ""


def extract_timestamp_text(parts: Column) -> Column:
    """A line's time rearranged as in ``2024-Feb-29 23:12:06``; mere punctuation if it has another form."""
    return rewrite_start(_get_part(parts, "time"), CLOCK_PATTERN, "$3-$2-$1 $4")


def logged_time(parts: Column, clock: Column) -> Column:
    """The wall-clock time of a line, ignoring its offset, or else its ISO 8601 time in UTC.

    ``clock`` is the line's :func:`clock_text`. The result is null if the time is unreadable or
    impossible, such as 31 February.
    """
    month_at, month_length = 6, 3
    month = find_in_set(
        ascii_lower(substring(clock, month_at, month_length)), lit(MONTHS)
    )
    in_digits = overlay(clock, month.cast("string"), month_at, month_length)
    return coalesce(
        in_digits.try_cast("timestamp_ntz"), parse_iso_time(_get_part(parts, "time"))
    )


def offset_minutes(parts: Column) -> Column:
    """The UTC offset that :func:`logged_time` ignored; null if the line has no valid one."""
    offset = rewrite_start(
        _get_part(parts, "time"), CLOCK_PATTERN + OFFSET_PATTERN, "${offset}"
    )
    hhmm = nullif(offset, lit("")).cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def build_record_fields(parts: Column, timestamp: Column) -> list[Column]:
    """The nine typed fields of a record. A size of ``-`` is 0, and one beyond 64 bits is null."""

    def request_part(name: str) -> Column:
        return coalesce(nullif(_get_part(parts, name), lit("")), lit(NO_REQUEST))

    size = _get_part(parts, "bytes")
    return alias_columns(
        ip=_get_part(parts, "ip"),
        timestamp=timestamp,
        method=request_part("method"),
        url=request_part("url"),
        protocol=request_part("protocol"),
        status=_get_part(parts, "status").try_cast("int"),
        bytes=when(size == MISSING_VALUE, 0).otherwise(size.try_cast("bigint")),
        referrer=_get_part(parts, "referrer"),
        user_agent=_get_part(parts, "user_agent"),
    )


def parse_log_record(line: Column) -> Column:
    """A log line as a struct of the nine record fields, or null if the line is unusable.

    This is the parser for use inside an expression. To parse and filter a whole table, prefer
    :func:`hitloom.operators.parsing.parse_lines`, which matches each line only once in any plan.
    """

    def record(parts: Column) -> Column:
        return struct(
            *build_record_fields(
                parts, logged_time(parts, extract_timestamp_text(parts))
            )
        )

    # As the argument of a function, the line is split once and not again for each field.
    candidates = transform(array(split_line(line)), record)
    return get(F.filter(candidates, lambda fields: fields["timestamp"].isNotNull()), 0)
