"""Tests for moving averages, spike flags and spike episodes."""

from datetime import timedelta

import pytest

from hitloom import Settings, schemas
from hitloom.operators import spikes, trends
from tests.builders import at, records, request, table, values


def series(spark, *windows):
    """Build a DataFrame of five-minute windows from (start, request count, error count, total bytes) tuples."""
    rows = (
        (
            at(start),
            at(start) + timedelta(minutes=5),
            count,
            total_bytes and total_bytes / count,
            total_bytes,
            errors,
        )
        for start, count, errors, total_bytes in windows
    )
    return table(
        spark, schemas.LOAD, (dict(zip(schemas.LOAD.names, row)) for row in rows)
    )


def values_in_window_order(df, *columns):
    return [row[1:] for row in values(df, "window_start", *columns)]


@pytest.mark.parametrize(
    "starts",
    [
        ["00:00", "00:05", "00:10", "00:15", "00:20"],
        ["2023-06-01 12:00", "2023-12-31 23:55", "00:00", "09:00", "2025-01-01 00:00"],
    ],
    ids=["adjacent", "far apart"],
)
def test_moving_average_skips_gaps_and_spike_threshold_is_exclusive(spark, starts):
    window_metrics = [(1, 0, 100), (2, 0, 200), (6, 0, 600), (20, 1, 4000), (4, 1, 400)]
    flagged_df = trends.with_trends(
        series(
            spark,
            *((start, *metrics) for start, metrics in zip(starts, window_metrics))
        )
    )
    assert values_in_window_order(flagged_df, *schemas.TRENDS.names) == [
        (1, 100, 0, False, False, False),
        (1.5, 100, 0, False, False, False),
        (3, 100, 0, False, False, True),
        pytest.approx((28 / 3, 400 / 3, 0.05 / 3, True, True, True)),
        pytest.approx((10, 400 / 3, 0.1, False, False, False)),
    ]


def test_window_with_null_bytes_counts_toward_frame_size(spark):
    sizes = {"00:00": 90, "00:05": None, "00:10": None, "00:15": None, "00:20": 30}
    flagged_df = trends.with_trends(
        series(spark, *((start, 1, 0, size) for start, size in sizes.items()))
    )
    assert values_in_window_order(
        flagged_df, "avg_bytes_ma3", "is_bandwidth_spike"
    ) == [(mean, False) for mean in (90, 90, 90, None, 30)]


def test_settings_override_window_frame_and_traffic_factor(spark):
    requests_df = records(
        spark, [request("00:10"), request("00:50")] + [request("01:30")] * 6
    )
    settings = Settings(window=timedelta(hours=1), frame=2, traffic_factor=1.4)
    flagged_df = trends.flagged_windows(requests_df, settings)
    assert values(flagged_df, "window_end", "avg_requests_ma3", "is_traffic_spike") == [
        (at("01:00"), 2, False),
        (at("02:00"), 4, True),
    ]


@pytest.mark.parametrize(
    "wrong", [{"window": timedelta(minutes=7)}, {"window": timedelta(0)}, {"frame": 0}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_episode_spans_multiple_days_and_ends_at_gap(spark):
    first_start = at("23:50")
    step = timedelta(minutes=5)
    starts = [first_start + step * i for i in [*range(600), 601]]
    flagged_df = trends.with_trends(
        series(spark, *((str(start), 1, 1, None) for start in starts))
    )
    assert values(
        spikes.find_episodes(flagged_df),
        "kind",
        "episode_start",
        "episode_end",
        "window_count",
    ) == [
        ("error", first_start, first_start + 600 * step, 600),
        ("error", starts[-1], starts[-1] + step, 1),
    ]
