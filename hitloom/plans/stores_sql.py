"""DuckDB reference queries for :mod:`hitloom.plans.stores`."""

from hitloom.plans import shared_sql as sql

_KEY = "day_bucket, timestamp, ip"

_RANKED_ARRIVALS = f"""
SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, record_id DESC) AS recency
FROM (SELECT DISTINCT * FROM ({sql.REQUESTS}) WHERE ip IS NOT NULL)"""

LATEST_REQUEST_PER_KEY = f"SELECT record_id, {sql.FIELDS}, day_bucket FROM ({_RANKED_ARRIVALS}) WHERE recency = 1"

RAW_KEY_COLLISIONS = f"""
SELECT day_bucket, count(*) AS record_count, count(*) FILTER (recency = 1) AS key_count,
    count(*) FILTER (recency = 2) AS collided_keys, count(*) FILTER (recency > 1) AS lost_records,
    coalesce(sum(bytes) FILTER (recency > 1), 0)::BIGINT AS lost_bytes,
    count(*) FILTER (recency > 1 AND status >= 400) AS lost_errors
FROM ({_RANKED_ARRIVALS}) GROUP BY day_bucket"""

_CONTENT = (
    "json_array(method, url, protocol, status, bytes, referrer, user_agent)::VARCHAR"
)

RECONCILE_RAW_LOGS = f"""
SELECT day_bucket, count(*) FILTER (kept IS NULL) AS only_in_feed, count(*) FILTER (fed IS NULL) AS only_in_store,
    count(*) FILTER (fed = kept) AS equal_rows, count(*) FILTER (fed <> kept) AS different_rows
FROM (SELECT {_KEY}, {_CONTENT} AS fed FROM ({LATEST_REQUEST_PER_KEY}))
FULL JOIN (SELECT {_KEY}, {_CONTENT} AS kept FROM raw_logs) USING ({_KEY})
GROUP BY day_bucket"""

MERGE_RAW_LOGS = f"""
WITH loaded AS (SELECT {sql.FIELDS}, day_bucket FROM ({LATEST_REQUEST_PER_KEY}))
SELECT * FROM loaded
UNION ALL SELECT {sql.FIELDS}, day_bucket FROM raw_logs ANTI JOIN loaded USING ({_KEY})"""

RAW_LOGS_NEWEST_FIRST = f"""
SELECT {sql.FIELDS}, day_bucket, row_number() OVER (PARTITION BY day_bucket ORDER BY timestamp DESC, ip) AS day_position
FROM raw_logs"""

METRIC_DOCUMENTS = f"""
SELECT {sql.DOCUMENT_COLUMNS}
FROM ({sql.wide_report()})
JOIN (SELECT window_start, {sql.TREND_COLUMNS} FROM ({sql.with_trends(sql.aggregate_per_window(sql.TRAFFIC_MEASURES))}))
USING (window_start)"""

BACKFILL_LOG_FILES = sql.with_trends(
    sql.aggregate_per_window(sql.SUMMARY_MEASURES, sql.FILE_REQUESTS)
)

REBUILD_METRICS_FROM_STORE = sql.with_trends(
    sql.aggregate_per_window(
        sql.TRAFFIC_MEASURES, sql.classify_records(f"SELECT {sql.FIELDS} FROM raw_logs")
    )
)

REFRESH_LATE_WINDOWS = sql.aggregate_per_window(
    f"{sql.TRAFFIC_MEASURES}, count(DISTINCT received_at::DATE) AS load_count, max(received_at::DATE) AS last_load"
)
