"""Explicit schemas for inputs and stores. Schemas are never inferred from files.

All timestamps are ``timestamp_ntz`` values in UTC, so results are independent of the session time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
DECIMAL_38 = DecimalType(38, 0)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types. Failed casts yield null."""
    return df.select(*(col(field.name).try_cast(field.dataType) for field in schema))


# Requests

RECORD = struct(
    ip=STRING,
    timestamp=TIMESTAMP_NTZ,
    method=STRING,
    url=STRING,
    protocol=STRING,
    status=INT,
    bytes=LONG,
    referrer=STRING,
    user_agent=STRING,
)
RECEIVED_RECORD = struct(struct(record_id=LONG), RECORD, received_at=TIMESTAMP_NTZ)
STORED_RECORD = struct(RECORD, day_bucket=DATE)
LINE_RECORD = struct(struct(line_id=LONG), STORED_RECORD, is_recovered=BOOLEAN)
ARCHIVED_RECORD = struct(struct(msg_partition=LONG, msg_offset=LONG), STORED_RECORD)
# Only the request columns the report needs; much smaller than a full record.
CLASSIFIED_REQUEST = struct(
    timestamp=TIMESTAMP_NTZ,
    ip=STRING,
    status=INT,
    bytes=LONG,
    path=STRING,
    browser_type=STRING,
    ip_class=STRING,
    method=STRING,
)

# Input feeds

LINE = struct(line_id=LONG, file_name=STRING, line=STRING)
REJECTED_LINE = struct(LINE, reason=STRING)
JSON_BODY = struct(json_id=LONG, body=STRING)
MESSAGE = struct(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=STRING,
    msg_key=BINARY,
    payload=BINARY,
    broker_time=TIMESTAMP_NTZ,
)
PUBLISHED_MESSAGE = struct(MESSAGE, line_id=LONG)

# Reference tables maintained by site operators

CLIENT_LABEL = struct(ip=STRING, is_automated=BOOLEAN, reviewed_on=DATE)
INCIDENT = struct(
    incident_id=LONG, kind=STRING, started_at=TIMESTAMP_NTZ, ended_at=TIMESTAMP_NTZ
)
CLASS_RULE = struct(rule_id=LONG, field_name=STRING, needle=STRING, class_name=STRING)

# Metrics

_WINDOW_BOUNDS = struct(window_start=TIMESTAMP_NTZ, window_end=TIMESTAMP_NTZ)
_LOAD = struct(request_count=LONG, avg_bytes=DOUBLE, total_bytes=LONG, error_count=LONG)
_TRAFFIC = struct(_LOAD, success_count=LONG, unique_visitors=LONG)
_PATH = struct(path=STRING, path_hits=LONG, path_avg_bytes=DOUBLE, path_errors=LONG)
_BROWSER = struct(browser_type=STRING, browser_requests=LONG, browser_avg_bytes=DOUBLE)
_IP_CLASS = struct(ip_class=STRING, ip_requests=LONG, unique_ips=LONG)
_SIZES = struct(
    p95_response_size=LONG,
    p99_response_size=LONG,
    max_response_size=LONG,
    min_response_size=LONG,
)
_METHOD = struct(method=STRING, method_count=LONG, method_avg_bytes=DOUBLE)

TRENDS = struct(
    avg_requests_ma3=DOUBLE,
    avg_bytes_ma3=DOUBLE,
    error_rate_ma3=DOUBLE,
    is_traffic_spike=BOOLEAN,
    is_error_spike=BOOLEAN,
    is_bandwidth_spike=BOOLEAN,
)
LOAD = struct(_WINDOW_BOUNDS, _LOAD)
TRAFFIC = struct(_WINDOW_BOUNDS, _TRAFFIC, timestamp=TIMESTAMP_NTZ)
PATH_METRICS = struct(_WINDOW_BOUNDS, _PATH)
BROWSER_METRICS = struct(_WINDOW_BOUNDS, _BROWSER)
IP_CLASS_METRICS = struct(_WINDOW_BOUNDS, _IP_CLASS)
RESPONSE_SIZES = struct(_WINDOW_BOUNDS, _SIZES)
METHOD_METRICS = struct(_WINDOW_BOUNDS, _METHOD)
WINDOW_SUMMARY = struct(TRAFFIC, _SIZES)
SUMS = struct(
    request_count=LONG,
    sized_count=LONG,
    exact_bytes=DECIMAL_38,
    error_count=LONG,
    success_count=LONG,
    timestamp=TIMESTAMP_NTZ,
)
PARTIAL_AGGREGATE = struct(
    struct(window_start=TIMESTAMP_NTZ, facet=STRING, text=STRING, size=LONG), SUMS
)
VISITOR_SUMS = struct(struct(window_start=TIMESTAMP_NTZ, ip=STRING), SUMS)
HOURLY_SKETCH = struct(
    hour_start=TIMESTAMP_NTZ, request_count=LONG, visitor_sketch=BINARY
)

REPORT = struct(
    struct(timestamp=TIMESTAMP_NTZ),
    _WINDOW_BOUNDS,
    _TRAFFIC,
    _PATH,
    _BROWSER,
    _IP_CLASS,
    _SIZES,
    _METHOD,
)
TRENDED_REPORT = struct(REPORT, TRENDS)

# Schemas of the tables joined to build a report, keyed by name, followed by the schema of their union.
REPORT_PARTS = {
    "totals": struct(_LOAD, _SIZES, success_count=LONG, timestamp=TIMESTAMP_NTZ),
    "path": _PATH,
    "browser_type": _BROWSER,
    "ip_class": _IP_CLASS,
    "method": _METHOD,
}
STACKED_PARTS = struct(
    struct(window_start=TIMESTAMP_NTZ, part=STRING), *REPORT_PARTS.values()
)


def _document_type(field: StructField) -> DataType:
    if field.name == "total_bytes" or field.name in _SIZES.names:
        return LONG
    return {LONG: INT, DOUBLE: FLOAT}.get(field.dataType, field.dataType)


# The search index uses 32-bit types for counts and averages; only byte totals and sizes stay 64-bit.
DOCUMENT = struct(**{field.name: _document_type(field) for field in TRENDED_REPORT})

# Streaming job outputs

BREAKDOWN = struct(
    window_start=TIMESTAMP_NTZ,
    dimension=STRING,
    dimension_value=STRING,
    request_count=LONG,
    avg_bytes=DOUBLE,
    error_count=LONG,
)
ERROR_RATE = struct(
    _WINDOW_BOUNDS, request_count=LONG, error_count=LONG, error_rate=DOUBLE
)
VISITOR_ESTIMATE = struct(
    window_start=TIMESTAMP_NTZ,
    ip_class=STRING,
    ip_requests=LONG,
    approx_unique_ips=LONG,
)
CLIENT_ALERT = struct(
    window_start=TIMESTAMP_NTZ,
    ip=STRING,
    ip_class=STRING,
    request_count=LONG,
    error_count=LONG,
)
SPIKE_ALERT = struct(
    _WINDOW_BOUNDS, kind=STRING, observed=LONG, threshold=DOUBLE, is_standing=BOOLEAN
)
BATCH_REPORT = struct(struct(batch_id=LONG), TRENDED_REPORT)
LEDGER = struct(
    batch_id=LONG,
    message_count=LONG,
    record_count=LONG,
    rejected_count=LONG,
    window_count=LONG,
    report_rows=LONG,
    first_time=TIMESTAMP_NTZ,
    last_time=TIMESTAMP_NTZ,
)
