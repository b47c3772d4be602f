"""DuckDB SQL equivalents of the tables written by the queries in :mod:`hitloom.plans.streams`."""

from hitloom.plans import shared_sql as sql

_TOPIC_TRAFFIC = sql.aggregate_per_window(sql.TRAFFIC_MEASURES, sql.TOPIC_REQUESTS)
_BATCH_REPORTS = sql.wide_report(sql.TOPIC_REQUESTS, by="batch_id")

PUBLISH_LOG_LINES = f"""
SELECT line_id, 'logs-topic' AS topic, 'log' AS msg_key, text AS payload
FROM ({sql.STRIPPED_LINES}) WHERE text <> ''"""

STREAM_BATCH_REPORTS = sql.with_trends(
    _BATCH_REPORTS, over_report_rows=True, by="batch_id"
)

STREAM_INDEX_DOCUMENTS = f"""
SELECT * EXCLUDE (batch_id) FROM ({STREAM_BATCH_REPORTS})
QUALIFY row_number() OVER (
    PARTITION BY timestamp ORDER BY batch_id DESC, path NULLS FIRST, browser_type, ip_class, method NULLS FIRST) = 1"""

STREAM_BATCH_LEDGER = f"""
SELECT batch_id, message_count, record_count, message_count - record_count AS rejected_count,
    coalesce(window_count, 0) AS window_count, coalesce(report_rows, 0) AS report_rows, first_time, last_time
FROM (
    SELECT batch_id, count(*) AS message_count, count(timestamp) AS record_count,
        min(timestamp) AS first_time, max(timestamp) AS last_time
    FROM ({sql.inspect_lines(sql.DECODED_MESSAGES)}) GROUP BY batch_id)
LEFT JOIN (
    SELECT batch_id, count(DISTINCT window_start) AS window_count, count(*) AS report_rows
    FROM ({_BATCH_REPORTS}) GROUP BY batch_id) USING (batch_id)"""

STREAM_METRICS_STORE = f"""
SELECT * FROM ({sql.wide_report(sql.TOPIC_REQUESTS)})
JOIN (SELECT window_start, {sql.TREND_COLUMNS} FROM ({sql.with_trends(_TOPIC_TRAFFIC)})) USING (window_start)"""

STREAM_APPLICATION = f"""
SELECT {sql.DOCUMENT_COLUMNS}, count(*) OVER (PARTITION BY window_start) AS report_rows
FROM ({STREAM_METRICS_STORE})
QUALIFY row_number() OVER (
    PARTITION BY window_start ORDER BY path NULLS FIRST, browser_type, ip_class, method NULLS FIRST) = 1"""

STREAM_RAW_UPSERT = f"""
SELECT {sql.FIELDS}, day_bucket
FROM (SELECT * FROM raw_logs UNION ALL BY NAME SELECT * FROM ({sql.TOPIC_REQUESTS}))
QUALIFY row_number() OVER (
    PARTITION BY day_bucket, timestamp, ip
    ORDER BY broker_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1"""

COMPACT_RAW_STORE = STREAM_RAW_UPSERT

STREAM_RAW_ARCHIVE = f"SELECT msg_partition, msg_offset, {sql.FIELDS}, day_bucket FROM ({sql.TOPIC_REQUESTS})"

STREAM_ALL_SINKS = f"""
SELECT day_bucket, count(*) AS raw_rows, sum(bytes)::BIGINT AS raw_bytes,
    count(DISTINCT window_start) AS window_count, count(*) AS metric_requests,
    sum(bytes)::BIGINT AS metric_bytes, {sql.ERRORS} AS metric_errors
FROM ({sql.TOPIC_REQUESTS}) GROUP BY day_bucket"""

STREAM_FILES_TO_ALERTS = f"""
WITH flagged AS MATERIALIZED ({sql.with_trends(sql.aggregate_per_window(sql.TRAFFIC_MEASURES, sql.FILE_REQUESTS))})
SELECT window_start, window_end, 'traffic' AS kind, request_count AS observed, 2 * avg_requests_ma3 AS threshold
FROM flagged WHERE is_traffic_spike
UNION ALL
SELECT window_start, window_end, 'error', error_count, 0.1::DOUBLE * avg_requests_ma3 FROM flagged WHERE is_error_spike
UNION ALL
SELECT window_start, window_end, 'bandwidth', total_bytes, 3 * avg_bytes_ma3 FROM flagged WHERE is_bandwidth_spike"""

STREAM_RESTART_RECOVERY = _TOPIC_TRAFFIC

STREAM_DROP_REPLAYS = (
    f"SELECT DISTINCT record_id, {sql.FIELDS}, received_at FROM log_records"
)

STREAM_BREAKDOWNS = " UNION ALL ".join(f"""
    SELECT window_start, '{dimension}' AS dimension, {dimension} AS dimension_value, count(*) AS request_count,
        {sql.MEAN_BYTES} AS avg_bytes, {sql.ERRORS} AS error_count
    FROM ({sql.REQUESTS}) GROUP BY ALL""" for dimension in sql.DIMENSIONS.split(", "))

STREAM_SLIDING_ERROR_RATE = f"""
SELECT span_start AS window_start, span_start + INTERVAL 15 MINUTE AS window_end, count(*) AS request_count,
    {sql.ERRORS} AS error_count, error_count / request_count AS error_rate
FROM (SELECT status, window_start - to_minutes(unnest([0, 5, 10])) AS span_start FROM ({sql.REQUESTS}))
GROUP BY span_start"""

STREAM_CLIENT_RATE_ALERTS = f"""
SELECT window_start, ip, ip_class, count(*) AS request_count, {sql.ERRORS} AS error_count
FROM ({sql.REQUESTS}) WHERE ip IS NOT NULL
GROUP BY ALL HAVING count(*) > 20"""
