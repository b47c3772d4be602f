"""DuckDB reference queries for :mod:`hitloom.plans.ingest`."""

from hitloom.plans import shared_sql as sql

DECODE_PAYLOADS = f"""
SELECT msg_partition, msg_offset, text AS line, coalesce(encode(text) <> payload, false) AS was_repaired
FROM ({sql.DECODED_MESSAGES})"""

PARSE_ACCESS_LINES = (
    f"SELECT line_id, {sql.FIELDS}, day_bucket FROM ({sql.FILE_REQUESTS})"
)

REJECTED_LINES = f"""
SELECT line_id, file_name, line, if(is_well_formed, 'bad_time', 'no_match') AS reason
FROM ({sql.inspect_lines(sql.STRIPPED_LINES)}) WHERE text <> '' AND timestamp IS NULL"""

_TOKEN_PATTERN = sql.TOKEN_PATTERN
_LENIENT_LINE_PATTERN = rf'^({_TOKEN_PATTERN}) {_TOKEN_PATTERN} {_TOKEN_PATTERN} \[(.*?)\] "(.*?)" ([0-9]{{3}}) ([0-9]+|-)( "(.*?)" "(.*?)"|$)'

RECOVER_REJECTED_LINES = f"""
SELECT line_id, part.ip, timestamp, words[1] AS method, words[2] AS url, words[3] AS protocol,
    try_cast(part.status AS INT) AS status, if(part.size = '-', 0, try_cast(part.size AS BIGINT)) AS bytes,
    if(part.headers = '', NULL, part.referrer) AS referrer, if(part.headers = '', NULL, part.agent) AS user_agent,
    timestamp::DATE AS day_bucket
FROM (
    SELECT line_id, part,
        coalesce(try_strptime(regexp_extract(part.time, '{_TOKEN_PATTERN}'), '%d/%b/%Y:%H:%M:%S'), {sql.parse_iso_timestamp("part.time")})
            AS timestamp,
        regexp_full_match(part.request, '{_TOKEN_PATTERN} {_TOKEN_PATTERN} {_TOKEN_PATTERN}') AS has_three_words,
        string_split(if(has_three_words, part.request, 'NULL NULL NULL'), ' ') AS words
    FROM (
        SELECT line_id, regexp_extract(text, '{_LENIENT_LINE_PATTERN}',
            ['ip', 'time', 'request', 'status', 'size', 'headers', 'referrer', 'agent']) AS part
        FROM ({sql.inspect_lines(sql.STRIPPED_LINES)}) WHERE timestamp IS NULL))
WHERE timestamp IS NOT NULL"""

PARSE_TIMES_TO_UTC = f"""
SELECT line_id, timestamp AS logged_time, if(abs(minutes) <= 18 * 60, minutes, NULL) AS offset_minutes,
    timestamp - to_minutes(coalesce(offset_minutes, 0)) AS utc_time, utc_time::DATE AS day_bucket
FROM (
    SELECT line_id, timestamp, time_words[2] AS word,
        CASE WHEN clock_time IS NOT NULL AND regexp_full_match(word, '[+-][0-9][0-9][0-5][0-9]')
            THEN if(word[1] = '-', -1, 1) * (word[2:3]::INT * 60 + word[4:5]::INT) END AS minutes
    FROM ({sql.FILE_REQUESTS}))"""

LOG_FILE_SUMMARY = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (text = '') AS blank_lines,
    count(timestamp) AS parsed_lines,
    count(*) FILTER (text <> '' AND NOT is_well_formed) AS no_match_lines,
    count(*) FILTER (is_well_formed AND timestamp IS NULL) AS bad_time_lines,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM ({sql.inspect_lines(sql.STRIPPED_LINES)}) GROUP BY file_name"""

IMPORT_JSON_RECORDS = f"""
SELECT *, timestamp::DATE AS day_bucket
FROM (
    SELECT json_id, object ->> 'ip' AS ip, {sql.parse_iso_timestamp("(object ->> 'timestamp')")} AS timestamp,
        object ->> 'method' AS method, object ->> 'url' AS url, object ->> 'protocol' AS protocol,
        try_cast(regexp_extract((object -> 'status')::VARCHAR, '^-?[0-9]+$') AS INT) AS status,
        try_cast(regexp_extract((object -> 'bytes')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS bytes,
        object ->> 'referrer' AS referrer, object ->> 'user_agent' AS user_agent
    FROM (SELECT json_id, if(json_valid(body), body, NULL)::JSON AS object FROM json_records))
WHERE timestamp IS NOT NULL"""

COMBINED_FEED_TRAFFIC = sql.aggregate_per_window(
    f"""{sql.TRAFFIC_MEASURES}, count(*) FILTER (feed = 'file') AS file_requests,
    count(*) FILTER (feed = 'topic') AS topic_requests, count(*) FILTER (feed = 'json') AS json_requests""",
    sql.classify_records(f"""
        SELECT 'file' AS feed, {sql.FIELDS} FROM ({sql.FILE_REQUESTS})
        UNION ALL SELECT 'topic', {sql.FIELDS} FROM ({sql.TOPIC_REQUESTS})
        UNION ALL SELECT 'json', {sql.FIELDS} FROM ({IMPORT_JSON_RECORDS})"""),
)

RECORD_QUALITY_PROFILE = " UNION ALL ".join(f"""
    SELECT received_at::DATE AS arrival_day, '{field}' AS field_name, count(*) AS row_count,
        count(*) - count({field}) AS null_count, count(*) FILTER ({field}::VARCHAR = '') AS empty_count,
        count(*) FILTER ({field}::VARCHAR IN ('NULL', '-')) AS placeholder_count,
        count(DISTINCT {field}) AS distinct_count
    FROM log_records GROUP BY arrival_day""" for field in sql.FIELDS.split(", "))

TOPIC_OFFSET_GAPS = """
SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    lag(broker_time) OVER in_order AS time_before, broker_time AS time_after
FROM log_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0"""

LATE_RECORD_AUDIT = f"""
SELECT window_start, count(*) AS request_count, count(*) FILTER (high_mark > timestamp) AS out_of_order_count,
    count(*) FILTER (high_mark > timestamp + INTERVAL 10 MINUTE) AS late_count,
    count(*) FILTER (high_mark >= window_end + INTERVAL 10 MINUTE) AS after_close_count,
    max(epoch_us(high_mark) - epoch_us(timestamp)) // 1000000 AS max_lateness_seconds
FROM (SELECT *, max(timestamp) OVER (ORDER BY received_at, record_id) AS high_mark FROM ({sql.REQUESTS}))
GROUP BY window_start"""

INGEST_LAG_PERCENTILES = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS record_count,
    count(*) FILTER (lag_ms > 600000) AS over_ten_minutes, {sql.percentile("lag_ms", 50)} AS p50_lag_ms,
    {sql.percentile("lag_ms", 95)} AS p95_lag_ms, {sql.percentile("lag_ms", 99)} AS p99_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(timestamp)) / 1000)::BIGINT AS lag_ms FROM ({sql.REQUESTS}))
GROUP BY hour_start"""
