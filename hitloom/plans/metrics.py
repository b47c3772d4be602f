"""Queries for five-minute window metrics and the wide report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitloom.functions.columns import alias_columns
from hitloom.functions.requests import is_error, is_success
from hitloom.operators import class_rules, metrics, report
from hitloom.operators.windows import with_day_bucket
from hitloom.sources.dataset import read_records, read_table


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's window, day, path, browser type, IP class and error and success flags."""
    classified = metrics.classify(with_day_bucket(read_records(spark, data_dir)))
    status_flags = alias_columns(
        is_error=is_error(col("status")), is_success=is_success(col("status"))
    )
    return classified.select(
        "record_id",
        "window_start",
        "day_bucket",
        "path",
        "browser_type",
        "ip_class",
        *status_flags
    )


def traffic_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, bytes, errors, successes and unique visitors per five-minute window."""
    return metrics.traffic(read_records(spark, data_dir))


def path_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits, mean response size and errors per URL path and five-minute window."""
    return metrics.by_path(read_records(spark, data_dir))


def browser_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count and mean response size per browser type and five-minute window."""
    return metrics.by_browser(read_records(spark, data_dir))


def ip_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct IPs per IP class (internal or external) and five-minute window."""
    return metrics.by_ip_class(read_records(spark, data_dir))


def method_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count and mean response size per HTTP method and five-minute window."""
    return metrics.by_method(read_records(spark, data_dir))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p95, p99, minimum and maximum response size per five-minute window."""
    return metrics.response_sizes(read_records(spark, data_dir))


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic and the response size distribution in one row per five-minute window."""
    return metrics.window_summary(read_records(spark, data_dir))


def wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26-column report that combines all six metric groups."""
    report_parts = report.build_report_parts(
        metrics.classify(read_records(spark, data_dir))
    )
    return report.wide_report(report.materialize_totals(report_parts))


def joint_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive traffic metrics for each observed combination of path, browser, IP class and method."""
    return metrics.joint_breakdown(read_records(spark, data_dir))


def custom_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per five-minute window by the custom user agent and IP classes in ``class_rules``."""
    return class_rules.by_custom_class(
        read_records(spark, data_dir), read_table(spark, data_dir, "class_rules")
    )
