"""Tests for building the wide report from requests and from partial aggregates."""

from itertools import product
from math import ceil
from statistics import fmean

import pytest

from hitloom import DEFAULTS, Settings, schemas
from hitloom.operators import metrics, report, tallies
from hitloom.sources.dataset import read_records
from tests.builders import at, records, request, table, values


def parts(requests_df, settings=DEFAULTS):
    return report.build_report_parts(metrics.classify(requests_df, settings), settings)


@pytest.fixture(scope="module")
def two_windows(spark):
    first_window = [request("00:00", url="/a"), request("00:00", url="/b")]
    second_window = [request("00:05", url="/a", user_agent="Chrome")] * 10 + [
        request("00:05", url="/b")
    ]
    return records(spark, first_window + second_window)


def test_report_cross_joins_breakdowns_within_window(two_windows):
    second_window_df = report.wide_report(parts(two_windows)).filter(
        "request_count = 11"
    )
    assert values(
        second_window_df, "path", "path_hits", "browser_type", "browser_requests"
    ) == [
        ("a", 10, "Chrome", 10),
        ("a", 10, "Other", 1),
        ("b", 1, "Chrome", 10),
        ("b", 1, "Other", 1),
    ]


def test_window_trends_differ_from_row_trends(two_windows):
    columns = ("avg_requests_ma3", "is_traffic_spike")
    assert (
        values(report.with_window_trends(parts(two_windows)), *columns)
        == [(2, False)] * 2 + [(6.5, False)] * 4
    )
    expected_row_trends = [
        (2, False),
        (2, False),
        (5, True),
        (8, False),
        (11, False),
        (11, False),
    ]
    assert (
        values(report.with_row_trends(parts(two_windows)), *columns)
        == expected_row_trends
    )


@pytest.mark.parametrize("frame", [1, 5])
def test_row_trends_match_global_moving_average(spark, frame):
    window_specs = {
        "00:00": ("a", "G"),
        "00:05": ("abc", "G"),
        "00:10": ("a", "G"),
        "2024-02-01 00:00": ("abcd", "GP"),
    }
    requests, rows = [], []
    for start, (paths, methods) in window_specs.items():
        requests += [
            request(start, url=f"/{path}", method=method)
            for path, method in product(paths, methods)
        ]
        rows += [
            (at(start), path, method, len(paths) * len(methods))
            for path, method in product(paths, methods)
        ]
    counts = [row[-1] for row in rows]
    expected = [
        (*row[:-1], fmean(counts[max(n + 1 - frame, 0) : n + 1]))
        for n, row in enumerate(rows)
    ]
    actual_df = report.with_row_trends(
        parts(records(spark, requests), Settings(frame=frame))
    )
    assert (
        values(actual_df, "window_start", "path", "method", "avg_requests_ma3")
        == expected
    )


def test_report_from_partial_aggregates_matches_report_from_requests(
    spark, awkward_dir
):
    requests_df = read_records(spark, awkward_dir)
    first_df, second_df = (
        tallies.compute_partial_aggregates(
            metrics.classify(requests_df).filter(f"pmod(record_id, 2) = {n}")
        )
        for n in (0, 1)
    )
    actual_df = report.wide_report(
        tallies.report_parts_from_aggregates(
            tallies.combine(first_df.unionByName(second_df))
        )
    )
    assert values(actual_df) == values(report.wide_report(parts(requests_df)))


def test_percentiles_from_partial_aggregates_are_exact_across_buckets_and_batches(
    spark,
):
    sizes = [None, -5000, -1, 0, 4095, 4096] * 5 + [n * n for n in range(270)]
    batches = (
        records(spark, [request(bytes=size) for size in sizes[n::2]]) for n in (0, 1)
    )
    first_df, second_df = (
        tallies.compute_partial_aggregates(metrics.classify(batch_df))
        for batch_df in batches
    )
    totals_df = tallies.report_parts_from_aggregates(
        tallies.combine(first_df.unionByName(second_df))
    ).totals
    sorted_sizes = sorted(size for size in sizes if size is not None)
    expected = (
        len(sizes),
        *(
            sorted_sizes[ceil(quantile * len(sorted_sizes)) - 1]
            for quantile in (0.95, 0.99)
        ),
    )
    assert values(
        totals_df, "request_count", "p95_response_size", "p99_response_size"
    ) == [expected]


def test_percentiles_of_large_window_are_within_error_bound(spark):
    count = 400_000
    sizes_df = spark.range(count, numPartitions=8).selectExpr(
        "timestamp_ntz'2024-01-01' AS timestamp", f"id * 7919 % {count} + 1 AS bytes"
    )
    (row,) = metrics.response_sizes(sizes_df).collect()
    assert (row.min_response_size, row.max_response_size) == (1, count)
    assert (row.p95_response_size, row.p99_response_size) == pytest.approx(
        (380_000, 396_000), abs=count / 10_000
    )


def test_count_overflowing_document_schema_becomes_null(spark):
    row = {"request_count": 2**31, "path_hits": 2**31 - 1, "total_bytes": 2**40}
    documents_df = schemas.conform_to_schema(
        table(spark, schemas.TRENDED_REPORT, [row]), schemas.DOCUMENT
    )
    assert values(documents_df, *row) == [(None, 2**31 - 1, 2**40)]
