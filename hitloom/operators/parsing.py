"""Parse log lines and topic messages into typed records, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, is_valid_utf8, isnotnull

from hitloom import schemas
from hitloom.functions import log_format
from hitloom.functions.columns import first_match, null_to_false, alias_columns
from hitloom.functions.text import decode_utf8, strip
from hitloom.functions.times import to_utc
from hitloom.operators.windows import with_day_bucket

# Possible parse outcomes for a line.
BLANK = "blank"
PARSED = "parsed"
NO_MATCH = "no_match"
BAD_TIME = "bad_time"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. A generator blocks this pushdown, and exploding a single-element array is nearly free.
    """
    return df.withColumn(name, explode(array(expr)))


def inspect_lines(
    lines: DataFrame, *, strip_lines: bool = True, apply_offset: bool = False
) -> DataFrame:
    """Parse every ``line``, adding its ``outcome``, record fields and ``offset_minutes``.

    The outcome is one of ``parsed``, ``blank``, ``no_match`` and ``bad_time``. The other added
    columns are only meaningful for parsed lines; ``timestamp`` is null for all others. It holds the
    wall-clock time as logged, unless ``apply_offset`` converts it to UTC.
    """
    return _inspect(
        lines, log_format.split_line(col("line"), strip=strip_lines), apply_offset
    )


def inspect_lines_lenient(lines: DataFrame, *, apply_offset: bool = False) -> DataFrame:
    """Parse like :func:`inspect_lines`, but also accept a user name, any request string, and a line that ends after the size."""
    return _inspect(
        lines, log_format.split_line_lenient(strip(col("line"))), apply_offset
    )


def _inspect(lines: DataFrame, split_expr: Column, apply_offset: bool) -> DataFrame:
    line = col("line")
    parts = col("_parts")
    timestamp_text = col("_clock")
    event_time = col("_time")
    split_lines = with_column_evaluated_once(lines, "_parts", split_expr)
    split_lines = with_column_evaluated_once(
        split_lines, "_clock", log_format.extract_timestamp_text(parts)
    )
    split_lines = with_column_evaluated_once(
        split_lines, "_time", log_format.logged_time(parts, timestamp_text)
    )
    outcome = first_match(
        [
            (isnotnull(event_time), PARSED),
            (log_format.is_well_formed(parts), BAD_TIME),
            (strip(line) == "", BLANK),
        ],
        default=NO_MATCH,
    )
    utc_offset = log_format.offset_minutes(parts)
    fields = log_format.build_record_fields(
        parts, to_utc(event_time, utc_offset) if apply_offset else event_time
    )
    return split_lines.select(
        *lines.columns,
        *fields,
        *alias_columns(offset_minutes=utc_offset, outcome=outcome)
    )


def get_valid_records(inspected_lines: DataFrame) -> DataFrame:
    """Return the successfully parsed records, with ``day_bucket`` added."""
    return with_day_bucket(inspected_lines).drop("line", "offset_minutes", "outcome")


def get_rejected_lines(inspected_lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that failed to parse, unchanged and with a rejection ``reason``."""
    return (
        inspected_lines.filter(col("outcome").isin(NO_MATCH, BAD_TIME))
        .drop(*schemas.RECORD.names, "offset_minutes")
        .withColumnRenamed("outcome", "reason")
    )


def parse_lines(lines: DataFrame, *, apply_offset: bool = False) -> DataFrame:
    """Replace ``line`` with the record fields and ``day_bucket``, dropping unparseable lines.

    Other columns, such as a line number, pass through.
    """
    return get_valid_records(inspect_lines(lines, apply_offset=apply_offset))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Strip whitespace from each ``line`` and drop those left empty."""
    stripped = with_column_evaluated_once(
        lines, "_stripped", strip(col("line"))
    ).filter(col("_stripped") != "")
    return stripped.withColumn("line", col("_stripped")).drop("_stripped")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace the binary ``payload`` with the decoded ``line``; ``was_repaired`` flags invalid UTF-8."""
    payload = col("payload")
    return messages.withColumns(
        {
            "line": decode_utf8(payload),
            "was_repaired": null_to_false(~is_valid_utf8(payload.cast("string"))),
        }
    ).drop("payload")


def inspect_messages(messages: DataFrame, *, apply_offset: bool = False) -> DataFrame:
    """Decode topic messages and apply :func:`inspect_lines`. Stripping whitespace is left to the log shipper."""
    lines = messages.withColumn("line", decode_utf8(col("payload"))).drop("payload")
    return inspect_lines(lines, strip_lines=False, apply_offset=apply_offset)


def parse_messages(messages: DataFrame, *, apply_offset: bool = False) -> DataFrame:
    """Replace ``payload`` with the record fields and ``day_bucket``, dropping unparseable messages."""
    return get_valid_records(inspect_messages(messages, apply_offset=apply_offset))
