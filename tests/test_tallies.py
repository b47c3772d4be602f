"""Tests that partial aggregates are exact and contain only the measures the report needs."""

from hitloom.operators import metrics, tallies
from tests.builders import records, request, values


def test_ip_and_bytes_facets_aggregate_only_request_count(spark):
    aggregates_df = tallies.compute_partial_aggregates(
        metrics.classify(records(spark, [request(), request()]))
    )
    facets_df = aggregates_df.filter("facet IN ('ip', 'bytes')")
    assert (
        values(facets_df, "request_count", "exact_bytes", "timestamp")
        == [(2, None, None)] * 2
    )


def test_byte_sums_are_exact_for_large_and_negative_values(spark):
    sizes = {
        "huge": [2**63 - 1] * 3,
        "mixed": [-(2**63), -1, 2**42, 2**21, 7],
        "unknown": [None],
    }
    requests_df = records(
        spark,
        [request(url=f"/{path}", bytes=size) for path in sizes for size in sizes[path]],
    )
    paths_df = tallies.compute_partial_aggregates(metrics.classify(requests_df)).filter(
        "facet = 'path'"
    )
    expected = [
        ("huge", sum(sizes["huge"])),
        ("mixed", sum(sizes["mixed"])),
        ("unknown", None),
    ]
    assert values(paths_df, "text", "exact_bytes") == expected
