"""Builders for small test inputs. All requests, clients and log lines are synthetic."""

from datetime import datetime
from time import sleep

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hitloom import schemas


def at(text):
    """Parse a timestamp such as ``2024-03-01 10:05:00``, or a time such as ``10:05`` on 2024-01-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def request(time="00:00", **fields):
    """Build a received record, using defaults for unspecified fields."""
    return {
        "record_id": 0,
        "ip": "203.0.113.9",
        "timestamp": time and at(time),
        "method": "GET",
        "url": "/a",
        "protocol": "HTTP/1.1",
        "status": 200,
        "bytes": 100,
        "referrer": "-",
        "user_agent": "curl/8.5",
        "received_at": at(time or "00:00"),
        **fields,
    }


def log_line(time="00:00", **fields):
    """Format a :func:`request` as an access log line."""
    return (
        '{ip} - - [{timestamp:%d/%b/%Y:%H:%M:%S} +0000] "{method} {url} {protocol}" '
        '{status:03} {bytes} "{referrer}" "{user_agent}"'
    ).format_map(request(time, **fields))


def message(offset, payload, **fields):
    """Build a topic message from a text or binary payload."""
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "logs-topic",
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "broker_time": at("00:00"),
        **fields,
    }


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark, schema, rows):
    """Create a DataFrame from dictionaries; missing keys become null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def records(spark, rows):
    """Create a DataFrame of received records."""
    return table(spark, schemas.RECEIVED_RECORD, rows)


def make_lines_df(spark, lines):
    """Create a DataFrame of log lines, numbered from 0."""
    return table(
        spark,
        schemas.LINE,
        (
            {"line_id": n, "file_name": "a.log", "line": line}
            for n, line in enumerate(lines)
        ),
    )


def write_parquet(path, schema, rows):
    """Write dictionaries to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def add_stream_file(source_dir, schema, rows):
    """Add a Parquet file to a streaming source directory."""
    # Spark orders files by modification time in milliseconds, so each file needs a distinct timestamp.
    sleep(0.02)
    write_parquet(
        source_dir / f"{len(list(source_dir.glob('*.parquet')))}.parquet", schema, rows
    )


def values(df, *columns):
    """Collect the given columns as sorted tuples, nulls first, or as scalars if a single column is given."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
