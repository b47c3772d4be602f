"""SQL fragments shared by the DuckDB reference queries.

The queries define expected results as simply as possible, using global sorts and Cartesian products,
so they validate the Spark plans independently rather than duplicating their implementation.
"""

# Regular expressions in RE2 syntax, where \s would match only ASCII whitespace.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
TOKEN_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
_LINE_PATTERN = rf'^({TOKEN_PATTERN}) - - \[(.*?)\] "(?:({TOKEN_PATTERN}) ({TOKEN_PATTERN}) ({TOKEN_PATTERN}))?" ([0-9]{{3}}) ([0-9]+|-) "(.*?)" "(.*?)"'

# Patterns for hex-encoded UTF-8: a valid byte sequence, and the maximal subpart of an ill-formed one.
_UTF8_CONTINUATION_BYTE = "[89AB][0-9A-F]"
_UTF8_THREE_BYTE_PREFIX = (
    f"(?:E0[AB][0-9A-F]|ED[89][0-9A-F]|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"(?:F0[9AB][0-9A-F]|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48[0-9A-F])"
)
_UTF8_VALID_SEQUENCE = f"[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|.."

FIELDS = "ip, timestamp, method, url, protocol, status, bytes, referrer, user_agent"
DIMENSIONS = "path, browser_type, ip_class, method"
ERRORS = "count(*) FILTER (status >= 400)"
SUCCESSES = "count(*) FILTER (status < 300)"
MEAN_BYTES = "sum(bytes)::DOUBLE / count(bytes)"
TREND_COLUMNS = "avg_requests_ma3, avg_bytes_ma3, error_rate_ma3, is_traffic_spike, is_error_spike, is_bandwidth_spike"


def percentile(expr: str, percent: int) -> str:
    """Build SQL for the nearest-rank percentile, at rank ceil(percent / 100 * n). Matches Spark's sketch for n < 10,000."""
    return f"list_sort(list({expr}) FILTER ({expr} IS NOT NULL))[({percent} * count({expr}) + 99) // 100]"


def parse_iso_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp to UTC. A full date is required."""
    return rf"""CASE WHEN regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d($|[T ])') THEN
        try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(regexp_extract({expr}, '([+-]\d\d):\d\d$', 1) AS INT) * 60
            + try_cast(regexp_replace({expr}, '^.*([+-])\d\d:(\d\d)$', '\1\2') AS INT), 0))
    END"""


def inspect_lines(lines_sql: str) -> str:
    """Build SQL that parses the ``text`` column into record fields, keeping rejected rows with a null timestamp."""
    return f"""
    SELECT * EXCLUDE (part), part.ip <> '' AS is_well_formed, part.ip,
        coalesce(clock_time, {parse_iso_timestamp("part.time")}) AS timestamp,
        coalesce(nullif(part.method, ''), 'NULL') AS method,
        coalesce(nullif(part.url, ''), 'NULL') AS url,
        coalesce(nullif(part.protocol, ''), 'NULL') AS protocol,
        try_cast(part.status AS INT) AS status,
        if(part.size = '-', 0, try_cast(part.size AS BIGINT)) AS bytes,
        part.referrer, part.user_agent
    FROM (
        SELECT *, regexp_extract_all(part.time, '{TOKEN_PATTERN}') AS time_words,
            try_strptime(time_words[1], '%d/%b/%Y:%H:%M:%S') AS clock_time
        FROM (
            SELECT *, regexp_extract(text, '{_LINE_PATTERN}',
                ['ip', 'time', 'method', 'url', 'protocol', 'status', 'size', 'referrer', 'user_agent']) AS part
            FROM ({lines_sql})))"""


def classify_records(records_sql: str) -> str:
    """Build SQL that adds window, day and dimension columns and drops records without a timestamp."""
    return f"""
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        timestamp::DATE AS day_bucket,
        regexp_extract(url, '^/([^?#]*)', 1) AS path,
        CASE WHEN contains(user_agent, 'Chrome') THEN 'Chrome'
            WHEN contains(user_agent, 'Firefox') THEN 'Firefox'
            WHEN contains(user_agent, 'Safari') THEN 'Safari'
            WHEN contains(user_agent, 'bot') THEN 'Bot' ELSE 'Other' END AS browser_type,
        if(ip ^@ '10.' OR ip ^@ '192.168.' OR ip ^@ '172.16.', 'Internal', 'External') AS ip_class
    FROM ({records_sql}) WHERE timestamp IS NOT NULL"""


STRIPPED_LINES = f"SELECT *, regexp_replace(line, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS text FROM access_lines"

DECODED_MESSAGES = f"""
SELECT *, msg_offset // 10000 AS batch_id,
    CASE WHEN payload IS NULL OR regexp_full_match(hex(payload), '(?:{_UTF8_VALID_SEQUENCE})*') THEN decode(payload)
    ELSE decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(payload), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}'),
        lambda piece: if(regexp_full_match(piece, '{_UTF8_VALID_SEQUENCE}'), piece, 'EFBFBD')), ''))) END AS text
FROM log_messages"""

REQUESTS = classify_records("FROM log_records")
FILE_REQUESTS = classify_records(inspect_lines(STRIPPED_LINES))
TOPIC_REQUESTS = classify_records(inspect_lines(DECODED_MESSAGES))

TRAFFIC_MEASURES = f"""count(*) AS request_count, {MEAN_BYTES} AS avg_bytes, sum(bytes)::BIGINT AS total_bytes,
    {ERRORS} AS error_count, {SUCCESSES} AS success_count, count(DISTINCT ip) AS unique_visitors,
    max(timestamp) AS timestamp"""
SIZE_MEASURES = f"""{percentile("bytes", 95)} AS p95_response_size, {percentile("bytes", 99)} AS p99_response_size,
    max(bytes) AS max_response_size, min(bytes) AS min_response_size"""
SUMMARY_MEASURES = f"{TRAFFIC_MEASURES}, {SIZE_MEASURES}"
PATH_MEASURES = f"path, count(*) AS path_hits, {MEAN_BYTES} AS path_avg_bytes, {ERRORS} AS path_errors"
BROWSER_MEASURES = (
    f"browser_type, count(*) AS browser_requests, {MEAN_BYTES} AS browser_avg_bytes"
)
IP_CLASS_MEASURES = (
    "ip_class, count(*) AS ip_requests, count(DISTINCT ip) AS unique_ips"
)
METHOD_MEASURES = f"method, count(*) AS method_count, {MEAN_BYTES} AS method_avg_bytes"

# The 32 report columns, cast to match the search index schema.
DOCUMENT_COLUMNS = """* REPLACE (
    request_count::INT AS request_count, avg_bytes::FLOAT AS avg_bytes, error_count::INT AS error_count,
    success_count::INT AS success_count, unique_visitors::INT AS unique_visitors, path_hits::INT AS path_hits,
    path_avg_bytes::FLOAT AS path_avg_bytes, path_errors::INT AS path_errors,
    browser_requests::INT AS browser_requests, browser_avg_bytes::FLOAT AS browser_avg_bytes,
    ip_requests::INT AS ip_requests, unique_ips::INT AS unique_ips, method_count::INT AS method_count,
    method_avg_bytes::FLOAT AS method_avg_bytes, avg_requests_ma3::FLOAT AS avg_requests_ma3,
    avg_bytes_ma3::FLOAT AS avg_bytes_ma3, error_rate_ma3::FLOAT AS error_rate_ma3)"""


def aggregate_per_window(
    measures: str, requests_sql: str = REQUESTS, key: str = "window_start, window_end"
) -> str:
    """Build SQL that groups classified requests by window and any non-aggregate columns in ``measures``."""
    return f"SELECT {key}, {measures} FROM ({requests_sql}) GROUP BY ALL"


def wide_report(requests_sql: str = REQUESTS, by: str = "") -> str:
    """Build SQL for the 26-column report, with ``by`` as an optional extra grouping column."""
    key_prefix = f"{by}, " if by else ""
    key = f"{key_prefix}window_start, window_end"
    breakdowns = (PATH_MEASURES, BROWSER_MEASURES, IP_CLASS_MEASURES, METHOD_MEASURES)
    joins = " ".join(
        f"JOIN ({aggregate_per_window(measures, 'FROM requests', key)}) USING ({key})"
        for measures in breakdowns
    )
    return f"""
    WITH requests AS MATERIALIZED ({requests_sql})
    SELECT {key_prefix}timestamp, window_start, window_end, request_count, avg_bytes, total_bytes, error_count,
        success_count, unique_visitors, path, path_hits, path_avg_bytes, path_errors, browser_type,
        browser_requests, browser_avg_bytes, ip_class, ip_requests, unique_ips, p95_response_size,
        p99_response_size, max_response_size, min_response_size, method, method_count, method_avg_bytes
    FROM ({aggregate_per_window(SUMMARY_MEASURES, "FROM requests", key)}) {joins}"""


def with_trends(
    series_sql: str, *, over_report_rows: bool = False, by: str = ""
) -> str:
    """Build SQL that adds three moving averages and three spike flags to a time series."""
    report_order = (
        "window_start, path NULLS FIRST, browser_type, ip_class, method NULLS FIRST"
    )
    return f"""
    SELECT *, request_count > 2 * avg_requests_ma3 AS is_traffic_spike,
        error_count > 0.1::DOUBLE * avg_requests_ma3 AS is_error_spike,
        coalesce(total_bytes > 3 * avg_bytes_ma3, false) AS is_bandwidth_spike
    FROM (
        SELECT *, list_avg(list(request_count::DOUBLE) OVER frame) AS avg_requests_ma3,
            list_avg(list(avg_bytes) OVER frame) AS avg_bytes_ma3,
            list_avg(list(error_count / request_count) OVER frame) AS error_rate_ma3
        FROM ({series_sql})
        WINDOW frame AS ({f"PARTITION BY {by}" if by else ""}
            ORDER BY {report_order if over_report_rows else "window_start"} ROWS 2 PRECEDING))"""
