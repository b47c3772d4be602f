"""Small tests with hand-computed results, covering ties, nulls, and window and day boundaries."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from hitloom import schemas
from hitloom.operators import (
    content,
    dashboards,
    feed_health,
    metrics,
    raw_keys,
    spikes,
    trends,
    visitors,
)
from hitloom.operators.incident_review import review_incidents
from hitloom.operators.windows import with_day_bucket
from hitloom.plans import models
from tests.builders import (
    at,
    make_lines_df,
    log_line,
    message,
    records,
    request,
    table,
    values,
    write_parquet,
)

DAY = date(2024, 1, 1)
NEXT_DAY = date(2024, 1, 2)
MIDNIGHT = "2024-01-02 00:00"


@pytest.fixture(scope="module")
def site(spark):
    blog_referrer = "https://Blog.example/post?from=feed"
    return records(
        spark,
        [
            request(
                "00:04:59", url="/shop/red-hat", ip="a", bytes=10, user_agent="somebot"
            ),
            request(
                "00:05",
                url="/shop/red-hat?x=1",
                ip="b",
                bytes=30,
                status=404,
                referrer=blog_referrer,
            ),
            request(
                "00:59:59",
                url="/hat",
                ip=None,
                bytes=None,
                status=500,
                referrer=blog_referrer,
            ),
            request("01:00", url="/hat", ip="a", bytes=5, status=None, referrer=None),
            request("23:59:59", url=None, ip="a", bytes=None),
            request(MIDNIGHT, url="/hat", ip="c", bytes=7, status=410),
            request(None, url="/untimed"),
        ],
    )


@pytest.fixture(scope="module")
def flood(spark):
    """Return a traffic spike: one request in each of the first two windows, then ten in the third."""
    spike = (
        [("b", "/y", 500)] * 3
        + [("a", "/x", 404)] * 3
        + [(None, None, 500)] * 3
        + [("c", "/y", 200)]
    )
    spike_requests = [
        request("00:10", ip=ip, url=url, status=status) for ip, url, status in spike
    ]
    return records(spark, [request("00:04:59"), request("00:09:59"), *spike_requests])


def test_top_paths_break_ties_by_path(site):
    assert values(content.top_paths(site, top=1)) == [
        (DAY, 1, "hat", 2, 1, 5, 1),
        (NEXT_DAY, 1, "hat", 1, 1, 7, 1),
    ]


def test_size_percentiles_ignore_null_sizes(site):
    assert values(content.size_percentiles(site)) == [
        ("hat", 2, 5, 7, 7, 7),
        ("shop/red-hat", 2, 10, 30, 30, 30),
    ]


def test_crawler_load_by_first_path_segment(site):
    assert values(content.crawler_load(site)) == [
        (DAY, None, 1, 0, 0, 0, 0),
        (DAY, "hat", 2, 0, 5, 0, 0),
        (DAY, "shop", 2, 1, 40, 10, 0.5),
        (NEXT_DAY, "hat", 1, 0, 7, 0, 0),
    ]


def test_term_index_counts_distinct_paths(site):
    assert values(content.build_term_index(site)) == [
        ("hat", 2, 5, 3),
        ("red", 1, 2, 1),
        ("shop", 1, 2, 1),
    ]


def test_referrer_hosts_and_broken_links(site):
    assert (DAY, "blog.example", 2, 2, 1) in values(content.by_referrer_host(site))
    seen_at = at("00:05")
    assert values(content.broken_links(site)) == [
        ("https://Blog.example/post", "shop/red-hat", 1, 1, seen_at, seen_at)
    ]


def test_rollup_counts_distinct_visitors_at_each_grain(site):
    rollup_df = dashboards.rollup(site)
    assert values(
        rollup_df,
        "grain",
        "period_start",
        "request_count",
        "total_bytes",
        "unique_visitors",
    ) == [
        ("all", None, 6, 52, 3),
        ("day", at("00:00"), 5, 45, 2),
        ("day", at(MIDNIGHT), 1, 7, 1),
        ("hour", at("00:00"), 3, 40, 2),
        ("hour", at("01:00"), 1, 5, 1),
        ("hour", at("23:00"), 1, None, 1),
        ("hour", at(MIDNIGHT), 1, 7, 1),
    ]


def test_fill_missing_windows_counts_consecutive_empty_windows(site):
    series = {
        start: measures
        for start, *measures in values(
            dashboards.fill_missing_windows(metrics.load(site))
        )
    }
    assert len(series) == 2 * 288
    assert [
        series[at(start)] for start in ("00:05", "00:50", "00:55", "2024-01-02 23:55")
    ] == [
        [1, 1, 30, 0],
        [0, 0, 0, 9],
        [1, 1, 0, 0],
        [0, 0, 0, 287],
    ]


def test_day_over_day_compares_with_same_window_on_previous_day(site):
    rows = values(dashboards.compare_day_over_day(metrics.load(site)))
    assert (rows[0], rows[-1]) == (
        (at("00:00"), 1, 0, 0, 0, None),
        (at(MIDNIGHT), 1, 1, 1, 0, 1),
    )


def test_status_mix_breaks_ties_by_lowest_status_code(spark):
    first_hour = [
        request("00:59:59", status=status) for status in (410, 404, 200, None)
    ]
    assert [
        row[1:]
        for row in values(
            dashboards.status_mix(records(spark, [*first_hour, request("01:00")]))
        )
    ] == [
        ("2xx", 1, 0.25, 200),
        ("4xx", 2, 0.5, 404),
        ("other", 1, 0.25, None),
        ("2xx", 1, 1, 200),
    ]


def test_file_summary_accounts_for_every_line(spark):
    # Synthetic log lines, two of them intentionally malformed.
    lines = [
        log_line("00:07"),
        log_line("00:01"),
        "\xa0",
        "junk",
        log_line().replace("01/Jan", "32/Jan"),
    ]
    assert values(feed_health.summarize_files(make_lines_df(spark, lines))) == [
        ("a.log", 5, 1, 2, 1, 1, at("00:01"), at("00:07"))
    ]


def test_quality_profile_distinguishes_null_empty_and_placeholder_values(spark):
    records_df = records(
        spark,
        [request(referrer=value) for value in (None, "", "-", "-", "x")]
        + [request(MIDNIGHT)],
    )
    profile = values(
        feed_health.profile_data_quality(records_df).filter("field_name = 'referrer'")
    )
    assert profile == [
        (DAY, "referrer", 5, 1, 1, 2, 3),
        (NEXT_DAY, "referrer", 1, 0, 0, 1, 1),
    ]


def test_offset_gaps_are_detected_per_partition(spark):
    messages = [
        message(offset, None, broker_time=at(f"00:{offset:02}"))
        for offset in (1, 2, 20)
    ]
    messages_df = table(
        spark, schemas.MESSAGE, [*messages, message(7, None, msg_partition=1)]
    )
    assert values(feed_health.find_offset_gaps(messages_df, block_bits=1)) == [
        (0, 3, 19, 17, at("00:02"), at("00:20"))
    ]


def test_lateness_is_measured_from_max_event_time_at_arrival(spark):
    times = ["00:15", "00:05", "00:04:59", None]
    records_df = records(
        spark,
        [
            request(time, record_id=n, received_at=at("00:20"))
            for n, time in enumerate(times)
        ],
    )
    assert values(feed_health.audit_late_records(records_df)) == [
        (at("00:00"), 1, 1, 1, 1, 601),
        (at("00:05"), 1, 1, 0, 0, 600),
        (at("00:15"), 1, 0, 0, 0, 0),
    ]


def test_ingest_lag_by_arrival_hour(spark):
    records_df = records(
        spark,
        [
            request(time, received_at=at("01:00"))
            for time in ("00:49:59", "00:50", "01:00:01", None)
        ],
    )
    assert values(feed_health.ingest_lag(records_df)) == [
        (at("01:00"), 3, 1, 600_000, 601_000, 601_000, 601_000)
    ]


def test_combined_traffic_deduplicates_visitors_across_feeds(spark):
    feeds = {
        "file": [request(ip="a"), request("00:05", ip="a")],
        "json": [request(ip="a"), request(ip=None)],
    }
    combined_df = feed_health.combined_traffic(
        {name: records(spark, rows) for name, rows in feeds.items()}
    )
    counts = values(
        combined_df,
        "request_count",
        "unique_visitors",
        "file_requests",
        "json_requests",
    )
    assert counts == [(1, 1, 1, 0), (3, 1, 1, 2)]


def test_key_collisions_deduplicate_replayed_records(spark):
    overwritten = [
        *[request(record_id=1, bytes=40, status=500)] * 2,
        request(record_id=2, bytes=None),
    ]
    requests = [
        *overwritten,
        request(record_id=3, status=404),
        request("00:00:01", record_id=4),
        request(ip=None, record_id=5),
    ]
    assert values(raw_keys.summarize_key_collisions(records(spark, requests))) == [
        (DAY, 4, 2, 1, 2, 40, 1)
    ]


@pytest.mark.parametrize("other_keys", [0, 4000], ids=["crowded", "among many"])
@pytest.mark.parametrize(
    "rivals, losses",
    [
        ([{"bytes": None, "status": None}] * 2, (1, 1, 0, 0, 0, 0)),
        (
            [{"record_id": None, "bytes": 7, "status": 500}] * 2 + [{}],
            (2, 1, 1, 1, 7, 1),
        ),
        (
            [
                {"record_id": 9, "received_at": None, "bytes": 7, "status": None},
                {"bytes": None},
            ],
            (2, 1, 1, 1, 7, 0),
        ),
        (
            [
                {"status": 404, "bytes": 1},
                {"status": 404, "bytes": 2},
                {"status": None},
            ],
            (3, 1, 1, 2, 101, 1),
        ),
        (
            [{"record_id": n, "bytes": 2**63 - 1} for n in range(3)],
            (3, 1, 1, 2, None, 0),
        ),
    ],
    ids=["copies", "no id", "no arrival", "reused id", "overflow"],
)
def test_key_collision_edge_cases(spark, rivals, losses, other_keys):
    requests = [request(**fields) for fields in rivals] + [
        request(None),
        request(ip=None),
    ]
    requests += [request(MIDNIGHT, ip=str(n)) for n in range(other_keys)]
    assert values(raw_keys.summarize_key_collisions(records(spark, requests)))[0] == (
        DAY,
        *losses,
    )


def test_reconciliation_uses_null_safe_equality(spark):
    source_rows = [
        request(ip="same", url="/replaced"),
        request(ip="same", url=None, record_id=1),
    ]
    source_rows += [request(ip="differs"), request(ip="new")]
    stored_rows = [
        request(ip="same", url=None),
        request(ip="differs", bytes=None),
        request(MIDNIGHT, ip="new"),
    ]
    audit_df = raw_keys.reconcile(
        records(spark, source_rows), with_day_bucket(records(spark, stored_rows))
    )
    assert values(audit_df) == [(DAY, 1, 0, 1, 1), (NEXT_DAY, 0, 1, 0, 0)]


def test_reconciliation_distinguishes_similar_values(spark):
    string_columns = ("method", "url", "protocol", "referrer", "user_agent")
    pairs = [
        *(
            ({column: None}, {column: text})
            for column in string_columns
            for text in ("", "null", "-1")
        ),
        *(
            ({column: None}, {column: number})
            for column in ("status", "bytes")
            for number in (0, -1)
        ),
        ({"referrer": None, "user_agent": "a"}, {"referrer": "a", "user_agent": None}),
        (
            {"referrer": "a,b", "user_agent": "c"},
            {"referrer": "a", "user_agent": "b,c"},
        ),
        ({"status": 20, "bytes": 11}, {"status": 201, "bytes": 1}),
        *(
            ({"url": "/\u00e9"}, {"url": url})
            for url in ("/e\u0301", "/\u00c9", "/\u00e9 ", "/\u00e9\0")
        ),
    ]
    source_df, stored_df = (
        records(spark, [request(ip=str(n), **row) for n, row in enumerate(side)])
        for side in zip(*pairs)
    )
    assert values(raw_keys.reconcile(source_df, with_day_bucket(stored_df))) == [
        (DAY, 0, 0, 0, len(pairs))
    ]
    assert values(raw_keys.reconcile(source_df, with_day_bucket(source_df))) == [
        (DAY, 0, 0, len(pairs), 0)
    ]


def test_reconciliation_compares_invalid_utf8_byte_for_byte(spark):
    # Both synthetic URLs are invalid UTF-8 and would decode to the same replacement character.
    source_df, stored_df = (
        records(spark, [request()]).withColumn("url", lit(url).cast("string"))
        for url in (b"\xfe", b"\xff")
    )
    assert values(raw_keys.reconcile(source_df, with_day_bucket(stored_df))) == [
        (DAY, 0, 0, 0, 1)
    ]


def test_reconciliation_handles_nulls_duplicates_and_wrong_day_buckets(spark):
    key_only_row = {"ip": "blank", "timestamp": at("00:00")}
    source_rows = [
        key_only_row,
        key_only_row,
        request(ip="misfiled"),
        request(ip=None),
        request(None),
    ]
    stored_rows = [{**key_only_row, "day_bucket": DAY}] * 2 + [
        request(ip="misfiled", day_bucket=NEXT_DAY)
    ]
    stored_rows += [request(ip=None, day_bucket=DAY), {}]
    audit_df = raw_keys.reconcile(
        records(spark, source_rows), table(spark, schemas.STORED_RECORD, stored_rows)
    )
    assert values(audit_df) == [
        (None, 0, 1, 0, 0),
        (DAY, 1, 1, 2, 0),
        (NEXT_DAY, 0, 1, 0, 0),
    ]


def test_path_spikes_use_per_path_baseline(spark):
    hits = {"/at": (1, 1, 4), None: (1, 1, 5)}
    times = ("00:04:59", "00:05", MIDNIGHT)
    requests = [
        request(time, url=url)
        for url in hits
        for time, count in zip(times, hits[url])
        for _ in range(count)
    ]
    flagged_df = trends.flag_path_spikes(
        metrics.by_path(
            records(spark, [*requests, request(MIDNIGHT, url="/new", status=500)])
        )
    )
    assert [row[1:] for row in values(flagged_df)[-3:]] == [
        (None, 5, 0, 7 / 3, True, False),
        ("at", 4, 0, 2, False, False),
        ("new", 1, 1, 1, False, True),
    ]


def test_bandwidth_spike_must_exceed_three_times_trailing_average(spark):
    sizes = {"00:04:59": 10, "00:05": None, "23:59:59": 30, MIDNIGHT: 61}
    load_df = metrics.load(
        records(spark, [request(time, bytes=size) for time, size in sizes.items()])
    )
    actual = [
        row[2:] for row in values(trends.flag_bandwidth_spikes_vs_previous(load_df))
    ]
    assert actual == [(None, False), (10, False), (10, False), (20, True)]


def test_top_clients_and_paths_per_spike(flood):
    start = at("00:10")
    clients_df = spikes.top_clients_per_traffic_spike(flood, top=2)
    assert values(clients_df) == [(start, 1, "a", 3, 0.3), (start, 2, "b", 3, 0.3)]
    assert values(spikes.top_paths_per_error_spike(flood)) == [
        (start, 1, None, 3, 3, 1 / 3),
        (start, 2, "x", 3, 3, 1 / 3),
        (start, 3, "y", 4, 3, 1 / 3),
    ]


def test_incident_interval_includes_start_and_excludes_end(spark, flood):
    intervals = [
        ("00:04:59", "00:10"),
        ("00:09:59.5", None),
        ("00:11", "00:12"),
        ("00:11", "00:11"),
        (MIDNIGHT, None),
    ]
    rows = [
        {"incident_id": n, "started_at": at(start), "ended_at": end and at(end)}
        for n, (start, end) in enumerate(intervals)
    ]
    assert [
        row[2:]
        for row in values(review_incidents(flood, table(spark, schemas.INCIDENT, rows)))
    ] == [
        (2, 0, 0, 200, None, None, None),
        (10, 9, 2, 1000, 300, 300, 300),
        (0, 0, 0, None, 240, 240, 240),
        *[(0, 0, 0, None, None, None, None)] * 2,
    ]


def test_byte_totals_return_null_on_int64_overflow(spark):
    records_df = records(
        spark, [request(bytes=2**63 - 1, record_id=n) for n in range(3)]
    )
    assert values(metrics.traffic(records_df), "total_bytes", "avg_bytes") == [
        (None, 2.0**63)
    ]
    for operator in (
        dashboards.rollup,
        content.crawler_load,
        visitors.top_clients,
        visitors.sessions,
    ):
        assert set(values(operator(records_df), "total_bytes")) == {None}
    assert values(raw_keys.summarize_key_collisions(records_df), "lost_bytes") == [None]


@pytest.mark.parametrize("size, total", [(2**63 - 1, None), (None, 7), (1, 9)])
def test_episode_total_is_null_if_any_window_overflows_int64(spark, size, total):
    records_df = records(
        spark,
        [
            *[request("23:59", status=500, bytes=size)] * 2,
            request(MIDNIGHT, status=500, bytes=7),
        ],
    )
    episodes_df = spikes.find_episodes(
        trends.with_trends(metrics.traffic(records_df))
    ).filter("kind = 'error'")
    assert values(episodes_df, "window_count", "total_bytes") == [(2, total)]


def test_route_metrics_and_failing_page_impact(spark, tmp_path):
    transitions = [
        request(url=url, referrer=f"{models.SITE}{page}")
        for page, url in [("/", "/item/1"), ("/item/1", "/")]
    ]
    failures = [
        request("00:04:59", url="/item/1", status=500, bytes=None),
        request("00:05", url="/item/2", status=404),
    ]
    write_parquet(
        tmp_path / "log_records.parquet",
        schemas.RECEIVED_RECORD,
        [*transitions, *failures, request(url=None)],
    )
    assert values(models.route_metrics(spark, str(tmp_path))) == [
        (at("00:00"), "", 1, 1, 0, 100),
        (at("00:00"), "item/{id}", 1, 2, 1, 100),
        (at("00:05"), "item/{id}", 1, 1, 1, 100),
    ]
    impact_df = models.failing_page_impact(spark, str(tmp_path))
    assert values(impact_df, "path", "impact") == [("item/1", pytest.approx(0.25))]
