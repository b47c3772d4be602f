"""DuckDB reference queries for the non-iterative analyses in :mod:`hitloom.plans.models`."""

from hitloom.plans import shared_sql as sql

TRAFFIC_FORECAST = f"""
WITH hours AS (
    SELECT day_bucket, hour_of_day, count(timestamp) AS requests, max(day_bucket) OVER () AS target_day
    FROM (SELECT day_bucket, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT day_bucket FROM ({sql.REQUESTS})))
    LEFT JOIN (SELECT *, hour(timestamp) AS hour_of_day FROM ({sql.REQUESTS})) USING (day_bucket, hour_of_day)
    GROUP BY day_bucket, hour_of_day)
SELECT target_day + to_hours(hour_of_day) AS hour_start,
    max(requests) FILTER (day_bucket = target_day) AS actual_requests,
    coalesce(median(requests) FILTER (day_bucket < target_day), 0)::DOUBLE AS forecast_requests
FROM hours GROUP BY target_day, hour_of_day"""
