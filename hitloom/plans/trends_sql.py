"""DuckDB SQL equivalents of the queries in :mod:`hitloom.plans.trends`."""

from hitloom.plans import shared_sql as sql

_FLAGGED_WINDOWS = sql.with_trends(sql.aggregate_per_window(sql.TRAFFIC_MEASURES))

MOVING_AVERAGES = f"""
SELECT window_start, request_count, avg_bytes, error_count / request_count AS error_rate,
    avg_requests_ma3, avg_bytes_ma3, error_rate_ma3
FROM ({_FLAGGED_WINDOWS})"""

SPIKE_FLAGS = f"""
SELECT window_start, window_end, request_count, avg_bytes, total_bytes, error_count, {sql.TREND_COLUMNS}
FROM ({_FLAGGED_WINDOWS})"""

REPORT_ROW_TRENDS = f"""
SELECT window_start, {sql.DIMENSIONS}, {sql.TREND_COLUMNS}
FROM ({sql.with_trends(sql.wide_report(), over_report_rows=True)})"""

BANDWIDTH_SPIKES_VS_PREVIOUS = f"""
SELECT window_start, total_bytes,
    avg(total_bytes::DOUBLE) OVER (ORDER BY window_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline_bytes,
    coalesce(total_bytes > 3 * baseline_bytes, false) AS is_bandwidth_spike
FROM ({sql.aggregate_per_window(sql.TRAFFIC_MEASURES)})"""

PATH_SPIKE_FLAGS = f"""
SELECT window_start, path, path_hits, path_errors,
    avg(path_hits::DOUBLE) OVER (PARTITION BY path ORDER BY window_start ROWS 2 PRECEDING) AS avg_hits_ma3,
    path_hits > 2 * avg_hits_ma3 AS is_traffic_spike, path_errors > 0.1::DOUBLE * avg_hits_ma3 AS is_error_spike
FROM ({sql.aggregate_per_window(sql.PATH_MEASURES)})"""

SPIKE_EPISODES = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS window_count, sum(request_count)::BIGINT AS request_count,
        sum(error_count)::BIGINT AS error_count, sum(total_bytes)::BIGINT AS total_bytes,
        max(request_count) AS peak_requests
    FROM (
        SELECT *, window_start - to_minutes(5 * row_number() OVER (ORDER BY window_start)) AS episode
        FROM ({_FLAGGED_WINDOWS}) WHERE is_{kind}_spike)
    GROUP BY episode""" for kind in ("traffic", "error", "bandwidth"))

TRAFFIC_SPIKE_CLIENTS = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, ip)::INT AS client_rank,
    ip, count(*) AS client_requests, count(*) / request_count AS request_share
FROM ({sql.REQUESTS}) JOIN ({SPIKE_FLAGS}) USING (window_start)
WHERE is_traffic_spike AND ip IS NOT NULL
GROUP BY window_start, ip, request_count
QUALIFY client_rank <= 5"""

ERROR_SPIKE_PATHS = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY path_errors DESC, path NULLS FIRST)::INT AS path_rank,
    path, path_hits, path_errors, path_errors / error_count AS error_share
FROM ({sql.aggregate_per_window(sql.PATH_MEASURES)}) JOIN ({SPIKE_FLAGS}) USING (window_start)
WHERE is_error_spike AND path_errors > 0
QUALIFY path_rank <= 5"""

_DETECTION_DELAYS = ", ".join(
    f"date_diff('microsecond', started_at, min(window_end) FILTER (is_{kind}_spike)) // 1000000 AS {kind}_delay_seconds"
    for kind in ("traffic", "error", "bandwidth")
)

INCIDENT_REVIEW = f"""
WITH spans AS (SELECT *, coalesce(ended_at, 'infinity') AS stop FROM incidents)
SELECT * FROM (
    SELECT incident_id, kind, count(timestamp) AS request_count, {sql.ERRORS} AS error_count,
        count(DISTINCT ip) FILTER (status >= 400) AS affected_visitors, try_cast(sum(bytes) AS BIGINT) AS total_bytes
    FROM spans LEFT JOIN log_records ON timestamp >= started_at AND timestamp < stop
    GROUP BY incident_id, kind)
JOIN (
    SELECT incident_id, {_DETECTION_DELAYS}
    FROM spans LEFT JOIN ({_FLAGGED_WINDOWS}) ON greatest(started_at, window_start) < least(stop, window_end)
    GROUP BY incident_id, started_at) USING (incident_id)"""
