"""Moving averages, spike detection and spike attribution."""

from pyspark.sql import DataFrame, SparkSession

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.functions.measures import ERROR_RATE
from hitloom.operators import metrics, report, spikes, trends
from hitloom.operators.incident_review import review_incidents
from hitloom.sources.dataset import read_records, read_table


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-window moving averages of request count, response size and error rate."""
    return trends.with_moving_averages(
        metrics.load(read_records(spark, data_dir))
    ).select(
        "window_start",
        "request_count",
        "avg_bytes",
        *alias_columns(error_rate=ERROR_RATE),
        "avg_requests_ma3",
        "avg_bytes_ma3",
        "error_rate_ma3",
    )


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each five-minute window with traffic, error and bandwidth spike flags."""
    return trends.flagged_windows(read_records(spark, data_dir))


def report_row_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and spike flags over wide report rows instead of time windows."""
    parts = report.build_report_parts(
        metrics.classify(read_records(spark, data_dir)), trends_only=True
    )
    return report.with_row_trends(report.materialize_totals(parts)).select(
        *report.REPORT_KEY, *schemas.TRENDS.names
    )


def bandwidth_spikes_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bandwidth spikes more selectively, against the average total bytes of the previous three windows."""
    return trends.flag_bandwidth_spikes_vs_previous(
        metrics.load(read_records(spark, data_dir))
    )


def path_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag traffic and error spikes for each URL path against its own moving average of hits."""
    return trends.flag_path_spikes(metrics.by_path(read_records(spark, data_dir)))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive flagged windows into episodes so that each incident raises one alert."""
    return spikes.find_episodes(spike_flags(spark, data_dir))


def traffic_spike_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five clients by request count for each traffic spike."""
    return spikes.top_clients_per_traffic_spike(read_records(spark, data_dir))


def error_spike_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five paths by error count for each error spike."""
    return spikes.top_paths_per_error_spike(read_records(spark, data_dir))


def incident_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged incident's affected traffic and visitors, and the detection delay per spike flag."""
    return review_incidents(
        read_records(spark, data_dir), read_table(spark, data_dir, "incidents")
    )
