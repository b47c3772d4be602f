"""DuckDB reference queries for :mod:`hitloom.plans.metrics`."""

from hitloom.plans import shared_sql as sql

CLASSIFY_REQUESTS = f"""
SELECT record_id, window_start, day_bucket, path, browser_type, ip_class,
    coalesce(status >= 400, false) AS is_error, coalesce(status < 300, false) AS is_success
FROM ({sql.REQUESTS})"""

TRAFFIC_PER_WINDOW = sql.aggregate_per_window(sql.TRAFFIC_MEASURES)
PATH_METRICS = sql.aggregate_per_window(sql.PATH_MEASURES)
BROWSER_METRICS = sql.aggregate_per_window(sql.BROWSER_MEASURES)
IP_CLASS_METRICS = sql.aggregate_per_window(sql.IP_CLASS_MEASURES)
METHOD_METRICS = sql.aggregate_per_window(sql.METHOD_MEASURES)
RESPONSE_SIZE_PERCENTILES = sql.aggregate_per_window(sql.SIZE_MEASURES)
WINDOW_SUMMARY = sql.aggregate_per_window(sql.SUMMARY_MEASURES)
WIDE_REPORT = sql.wide_report()

JOINT_BREAKDOWN = f"""
SELECT window_start, {sql.DIMENSIONS}, count(*) AS request_count, sum(bytes)::BIGINT AS total_bytes,
    {sql.ERRORS} AS error_count, {sql.SUCCESSES} AS success_count
FROM ({sql.REQUESTS}) GROUP BY ALL"""

CUSTOM_CLASS_METRICS = f"""
SELECT window_start, field_name, class_name, count(*) AS request_count, {sql.MEAN_BYTES} AS avg_bytes,
    count(DISTINCT ip) AS unique_ips
FROM (
    SELECT window_start, ip, bytes, 'user_agent' AS field_name, coalesce((
        SELECT arg_min(r.class_name, r.rule_id) FROM class_rules r
        WHERE r.field_name = 'user_agent' AND r.needle <> '' AND contains(user_agent, r.needle)
    ), 'Other') AS class_name FROM ({sql.REQUESTS})
    UNION ALL
    SELECT window_start, ip, bytes, 'ip', coalesce((
        SELECT arg_min(r.class_name, r.rule_id) FROM class_rules r
        WHERE r.field_name = 'ip' AND r.needle <> '' AND starts_with(ip, r.needle)
    ), 'External') FROM ({sql.REQUESTS}))
GROUP BY ALL"""
