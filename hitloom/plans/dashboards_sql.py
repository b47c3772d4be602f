"""DuckDB reference queries for :mod:`hitloom.plans.dashboards`."""

from hitloom.plans import shared_sql as sql

_TRAFFIC_SERIES = sql.aggregate_per_window(sql.TRAFFIC_MEASURES)
_REQUESTS_WITH_IP = f"SELECT * FROM ({sql.REQUESTS}) WHERE ip IS NOT NULL"

DASHBOARD_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {period}::TIMESTAMP AS period_start, count(*) AS request_count,
        {sql.MEAN_BYTES} AS avg_bytes, sum(bytes)::BIGINT AS total_bytes, {sql.ERRORS} AS error_count,
        {sql.ERRORS} / nullif(count(*), 0) AS error_rate, count(DISTINCT ip) AS unique_visitors
    FROM ({sql.REQUESTS}) GROUP BY ALL"""
    for grain, period in {
        "hour": "date_trunc('hour', timestamp)",
        "day": "day_bucket",
        "all": "NULL",
    }.items()
)

DENSE_TRAFFIC_SERIES = f"""
SELECT slot AS window_start, coalesce(request_count, 0) AS request_count, coalesce(error_count, 0) AS error_count,
    coalesce(total_bytes, 0) AS total_bytes,
    date_diff('minute', max(series.window_start) OVER (ORDER BY slot), slot) // 5 AS silent_windows
FROM (
    SELECT day_bucket + to_minutes(5 * unnest(range(288))) AS slot
    FROM (SELECT DISTINCT day_bucket FROM ({sql.REQUESTS})))
LEFT JOIN ({_TRAFFIC_SERIES}) series ON series.window_start = slot"""

DAY_OVER_DAY_TRAFFIC = f"""
SELECT today.window_start, today.request_count, today.error_count,
    coalesce(yesterday.request_count, 0) AS previous_requests, coalesce(yesterday.error_count, 0) AS previous_errors,
    today.request_count / yesterday.request_count AS request_ratio
FROM ({_TRAFFIC_SERIES}) today
LEFT JOIN ({_TRAFFIC_SERIES}) yesterday ON yesterday.window_start = today.window_start - INTERVAL 24 HOUR"""

STATUS_MIX_PER_HOUR = f"""
SELECT hour_start, if(status BETWEEN 100 AND 599, (status // 100) || 'xx', 'other') AS status_class,
    sum(n)::BIGINT AS request_count,
    sum(n)::DOUBLE / (sum(sum(n)) OVER (PARTITION BY hour_start))::DOUBLE AS request_share,
    first(status ORDER BY n DESC, status) FILTER (status IS NOT NULL) AS top_status
FROM (SELECT date_trunc('hour', timestamp) AS hour_start, status, count(*) AS n FROM ({sql.REQUESTS}) GROUP BY ALL)
GROUP BY hour_start, status_class"""

TOP_PATHS_PER_DAY = f"""
SELECT day_bucket, row_number() OVER (PARTITION BY day_bucket ORDER BY count(*) DESC, path)::INT AS path_rank,
    path, count(*) AS path_hits, {sql.ERRORS} AS path_errors, {sql.MEAN_BYTES} AS path_avg_bytes,
    count(DISTINCT ip) AS unique_visitors
FROM ({sql.REQUESTS}) WHERE path IS NOT NULL
GROUP BY day_bucket, path
QUALIFY path_rank <= 20"""

PATH_SIZE_PERCENTILES = f"""
SELECT path, count(*) AS sized_requests, {sql.percentile("bytes", 50)} AS p50_response_size,
    {sql.percentile("bytes", 95)} AS p95_response_size, {sql.percentile("bytes", 99)} AS p99_response_size,
    max(bytes) AS max_response_size
FROM ({sql.REQUESTS}) WHERE bytes IS NOT NULL GROUP BY path"""

CRAWLER_LOAD_BY_SECTION = f"""
SELECT day_bucket, regexp_extract(path, '^[^/]*') AS site_section, count(*) AS request_count,
    count(*) FILTER (browser_type = 'Bot') AS bot_requests, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(bytes) FILTER (browser_type = 'Bot'), 0)::BIGINT AS bot_bytes,
    bot_requests / request_count AS bot_share
FROM ({sql.REQUESTS}) GROUP BY day_bucket, site_section"""

PATH_TERM_INDEX = rf"""
SELECT term, count(DISTINCT path) AS path_count, count(*) AS hit_count, {sql.ERRORS} AS error_count
FROM (
    SELECT path, status, unnest(list_distinct(regexp_extract_all(lower(path), '[\pL\pM\p{{Nd}}]+'))) AS term
    FROM ({sql.REQUESTS}))
GROUP BY term"""

REFERRER_HOSTS = f"""
SELECT day_bucket,
    CASE WHEN coalesce(referrer, '') IN ('', '-') THEN '(direct)' WHEN host = '' THEN '(invalid)'
        ELSE translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS referrer_host,
    count(*) AS request_count, {sql.ERRORS} AS error_count, count(DISTINCT ip) AS unique_visitors
FROM (SELECT *, regexp_extract(referrer, '^[A-Za-z]+://([^/?#:]*)', 1) AS host FROM ({sql.REQUESTS}))
GROUP BY ALL"""

BROKEN_LINKS = f"""
SELECT regexp_extract(referrer, '^[^?#]*') AS source_page, path, count(*) AS hit_count,
    count(DISTINCT ip) AS unique_visitors, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({sql.REQUESTS}) WHERE url IS NOT NULL AND status IN (404, 410) AND referrer NOT IN ('', '-')
GROUP BY ALL"""

TOP_CLIENTS_PER_DAY = f"""
SELECT day_bucket,
    row_number() OVER (PARTITION BY day_bucket ORDER BY coalesce(sum(bytes), 0) DESC, ip)::INT AS client_rank,
    ip, ip_class, coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(*) AS request_count,
    {sql.ERRORS} AS error_count
FROM ({_REQUESTS_WITH_IP})
GROUP BY day_bucket, ip, ip_class
QUALIFY client_rank <= 20"""

VISITOR_SESSIONS = f"""
SELECT ip, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS request_count,
    {sql.ERRORS} AS error_count, sum(bytes)::BIGINT AS total_bytes,
    first(url ORDER BY timestamp, record_id) AS entry_url, last(url ORDER BY timestamp, record_id) AS exit_url
FROM (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY ip ORDER BY timestamp) AS visit
    FROM (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) + INTERVAL 30 MINUTE
            AS follows_silence
        FROM ({_REQUESTS_WITH_IP})))
GROUP BY ip, visit"""

NEW_AND_RETURNING_VISITORS = f"""
WITH days AS (SELECT DISTINCT ip, day_bucket FROM ({_REQUESTS_WITH_IP}))
SELECT day_bucket, count(*) AS unique_visitors, count(*) FILTER (NOT came_earlier) AS new_visitors,
    count(*) FILTER (came_earlier) AS returning_visitors, count(*) FILTER (came_yesterday) AS retained_visitors
FROM (
    SELECT day_bucket, EXISTS (FROM days d WHERE d.ip = today.ip AND d.day_bucket < today.day_bucket) AS came_earlier,
        EXISTS (FROM days d WHERE d.ip = today.ip AND d.day_bucket = today.day_bucket - 1) AS came_yesterday
    FROM days today)
GROUP BY day_bucket"""

HEAVY_HITTER_REQUESTS = f"""
SELECT ip, path, count(*) AS approx_hits
FROM ({_REQUESTS_WITH_IP}) WHERE url IS NOT NULL
GROUP BY ip, path
QUALIFY count(*) * 1000 > sum(count(*)) OVER ()"""
