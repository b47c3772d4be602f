"""Tests for sessionization, heavy hitters and the accuracy of approximate visitor counts."""

from hitloom.operators import visitors
from hitloom.plans import dashboards, shared_sql, streams
from tests.builders import at, records, request, values
from tests.comparison import connect_duckdb


def assert_estimates_within_tolerance(estimates, exact_counts):
    pairs = list(zip(estimates, exact_counts, strict=True))
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)


def test_session_ends_only_when_gap_exceeds_inactivity_timeout(spark):
    times = ["23:40", "23:40", "2024-01-02 00:10", "2024-01-02 00:40:01"]
    urls = ["/second", None, "/last", "/next"]
    requests = [
        request(time, record_id=n, url=url)
        for time, n, url in zip(times, [2, 1, 3, 4], urls)
    ]
    sessions_df = visitors.sessions(records(spark, requests))
    assert values(
        sessions_df, "session_start", "request_count", "entry_url", "exit_url"
    ) == [
        (at(times[0]), 3, None, "/last"),
        (at(times[3]), 1, "/next", "/next"),
    ]


def test_heavy_hitter_must_exceed_frequency_threshold(spark):
    requests = (
        [request(url="/over")] * 11
        + [request(url="/at")] * 10
        + [request(url=f"/{n}") for n in range(79)]
    )
    assert values(
        visitors.find_heavy_hitters(records(spark, requests), one_in=10), "path", "hits"
    ) == [("over", 11)]


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    # Each hour has 40,000 distinct IPs, half of which also appear in the previous hour.
    requests_df = spark.range(120_000).selectExpr(
        "timestamp_ntz'2024-01-01' + (id div 40000) * INTERVAL 1 HOUR AS timestamp",
        "string(id - id div 40000 * 20000) AS ip",
    )
    _, _, hourly, rolling = zip(
        *values(
            visitors.estimate_rolling_visitors(
                visitors.build_hourly_sketches(requests_df), hours=2
            )
        )
    )
    assert_estimates_within_tolerance(hourly, [40_000] * 3)
    assert_estimates_within_tolerance(rolling, [40_000, 60_000, 60_000])


def test_rolling_estimates_are_close_to_exact_counts(spark, dataset):
    exact_counts = connect_duckdb(dataset).sql("""
        WITH hits AS (SELECT date_trunc('hour', timestamp) AS start, ip FROM log_records WHERE timestamp IS NOT NULL)
        SELECT start, count(*), count(DISTINCT ip),
            (SELECT count(DISTINCT ip) FROM hits WHERE start BETWEEN own.start - INTERVAL 23 HOUR AND own.start)
        FROM hits own GROUP BY start ORDER BY start""")
    expected = list(zip(*exact_counts.fetchall()))
    actual = list(zip(*values(dashboards.approx_rolling_visitors(spark, dataset))))
    assert actual[:2] == expected[:2]
    assert_estimates_within_tolerance(actual[2], expected[2])
    assert_estimates_within_tolerance(actual[3], expected[3])


def test_streaming_estimates_are_close_to_exact_counts(spark, dataset):
    query = shared_sql.aggregate_per_window(
        shared_sql.IP_CLASS_MEASURES, key="window_start"
    )
    expected = list(zip(*sorted(connect_duckdb(dataset).sql(query).fetchall())))
    actual = list(zip(*values(streams.stream_visitor_estimates(spark, dataset))))
    assert actual[:3] == expected[:3]
    assert_estimates_within_tolerance(actual[3], expected[3])
