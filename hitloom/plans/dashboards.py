"""Dashboard queries that complement the five-minute metrics: rollups, content and visitor analytics."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import content, dashboards, metrics, visitors
from hitloom.sources.dataset import read_records
from hitloom.stores.metrics import sketch_table
from hitloom.workspace import new_scratch_path


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by hour, by day and overall for summary views."""
    return dashboards.rollup(read_records(spark, data_dir))


def dense_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled five-minute series, including the empty windows that spike detection skips."""
    return dashboards.fill_missing_windows(metrics.load(read_records(spark, data_dir)))


def day_over_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each five-minute window with the same window on the previous day."""
    return dashboards.compare_day_over_day(metrics.load(read_records(spark, data_dir)))


def status_mix_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly responses by status class to distinguish client errors from server errors."""
    return dashboards.status_mix(read_records(spark, data_dir))


def top_paths_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested paths for each day."""
    return content.top_paths(read_records(spark, data_dir))


def path_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail response sizes per path to identify large pages."""
    return content.size_percentiles(read_records(spark, data_dir))


def crawler_load_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bot share of daily traffic for each site section."""
    return content.crawler_load(read_records(spark, data_dir))


def path_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of path terms and their traffic for keyword search."""
    return content.build_term_index(read_records(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily requests by referrer host."""
    return content.by_referrer_host(read_records(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that link to missing paths."""
    return content.broken_links(read_records(spark, data_dir))


def top_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clients by bandwidth for each day."""
    return visitors.top_clients(read_records(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests using a 30-minute inactivity timeout."""
    return visitors.sessions(read_records(spark, data_dir))


def new_and_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning visitors for each day."""
    return visitors.count_new_and_returning(read_records(spark, data_dir))


def heavy_hitter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (client, path) pairs with over 0.1% of all requests. Despite its name, ``approx_hits`` is exact."""
    return visitors.find_heavy_hitters(read_records(spark, data_dir)).withColumnRenamed(
        "hits", "approx_hits"
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly visitor sketches and use them to estimate hourly and trailing 24-hour distinct visitors."""
    table = sketch_table(spark, new_scratch_path(spark, "visitor-sketches"))
    table.replace_partitions(
        visitors.build_hourly_sketches(read_records(spark, data_dir))
    )
    return visitors.estimate_rolling_visitors(table.read())
