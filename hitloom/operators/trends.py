"""Moving averages and spike detection over a windowed time series.

Frames are row-based, not time-based: windows without records are skipped, however long the gap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, to_date

from hitloom.functions import measures
from hitloom.functions.columns import null_to_false
from hitloom.operators import metrics
from hitloom.operators.ordering import with_lookback
from hitloom.settings import DEFAULTS, Settings

SPIKE_KINDS = ("traffic", "error", "bandwidth")

# Maps each moving average column to its input expression.
_MOVING_AVERAGE_INPUTS = {
    "avg_requests_ma3": "request_count",
    "avg_bytes_ma3": "avg_bytes",
    "error_rate_ma3": measures.ERROR_RATE,
}


def with_series_lookback(
    series_df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    depth: int,
    by: Sequence[str] = (),
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add columns computed over up to ``depth`` preceding rows in time order.

    A series grows with time rather than traffic, so partitioning on ``by`` keeps tasks balanced.
    A single series is partitioned by day instead.
    """
    blocks = [] if by else [to_date("window_start")]
    return with_lookback(
        series_df,
        build_columns,
        depth=depth,
        order=["window_start", *then_by],
        blocks=blocks,
        by=by,
    )


def _moving_average_frame(window_spec: WindowSpec, settings: Settings) -> WindowSpec:
    return window_spec.rowsBetween(1 - settings.frame, Window.currentRow)


def with_moving_averages(
    series_df: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add simple moving averages of request count, mean response size and error rate.

    ``by`` identifies independent series; ``then_by`` breaks ties between rows in the same window.
    """

    def build_averages(window_spec: WindowSpec) -> dict[str, Column]:
        frame = _moving_average_frame(window_spec, settings)
        return {
            name: avg(F.expr(expr)).over(frame)
            for name, expr in _MOVING_AVERAGE_INPUTS.items()
        }

    return with_series_lookback(
        series_df, build_averages, settings.frame - 1, by, then_by
    )


def spike_thresholds(settings: Settings = DEFAULTS) -> dict[str, tuple[Column, Column]]:
    """Return the observed value and the threshold it must exceed for each spike kind.

    The bandwidth check compares a window's total bytes with the mean size of one response, so it fires
    for most high-traffic windows. :func:`flag_bandwidth_spikes_vs_previous` is more selective.
    """
    avg_requests = col("avg_requests_ma3")
    return {
        "traffic": (col("request_count"), avg_requests * settings.traffic_factor),
        "error": (col("error_count"), avg_requests * settings.error_factor),
        "bandwidth": (
            col("total_bytes"),
            col("avg_bytes_ma3") * settings.bandwidth_factor,
        ),
    }


def with_spike_flags(
    smoothed_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the three ``is_<kind>_spike`` flags. A flag is false if value and threshold are equal or either is null."""
    thresholds = spike_thresholds(settings)
    return smoothed_df.withColumns(
        {
            f"is_{kind}_spike": null_to_false(observed > threshold)
            for kind, (observed, threshold) in thresholds.items()
        }
    )


def with_trends(
    series_df: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add the moving averages and the spike flags."""
    return with_spike_flags(
        with_moving_averages(series_df, settings, by, then_by), settings
    )


def flagged_windows(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return per-window load metrics with moving averages and spike flags."""
    return with_trends(metrics.load(records, settings), settings)


def flag_bandwidth_spikes_vs_previous(
    series_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag bandwidth spikes relative to ``baseline_bytes``, the mean total bytes of the preceding windows."""

    def build_baseline(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "baseline_bytes": avg("total_bytes").over(
                window_spec.rowsBetween(-settings.frame, -1)
            )
        }

    baseline_df = with_series_lookback(
        series_df.select("window_start", "total_bytes"), build_baseline, settings.frame
    )
    threshold = col("baseline_bytes") * settings.bandwidth_factor
    return baseline_df.withColumn(
        "is_bandwidth_spike", null_to_false(col("total_bytes") > threshold)
    )


def flag_path_spikes(
    path_series_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the moving average of hits and the traffic and error spike flags for each path.

    Even the busiest path has only one row per window, so partitioning by path alone keeps tasks balanced.
    """
    frame = _moving_average_frame(
        Window.partitionBy("path").orderBy("window_start"), settings
    )
    avg_hits = col("avg_hits_ma3")
    return (
        path_series_df.select("window_start", "path", "path_hits", "path_errors")
        .withColumn("avg_hits_ma3", avg("path_hits").over(frame))
        .withColumn(
            "is_traffic_spike", col("path_hits") > avg_hits * settings.traffic_factor
        )
        .withColumn(
            "is_error_spike", col("path_errors") > avg_hits * settings.error_factor
        )
    )
