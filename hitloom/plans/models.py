"""Iterative and machine learning analyses."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.models import (
    automated_clients,
    baseline,
    forecast,
    incidents,
    page_rank,
    routes,
    segments,
)
from hitloom.operators import metrics
from hitloom.sources.dataset import read_records, read_table

# The site that produced the dataset's logs; referrers from it count as internal page transitions.
SITE = "https://shop.example"


def clipped_traffic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline traffic per hour of day, excluding spikes by iterative sigma clipping."""
    return baseline.sigma_clipped_baseline(metrics.load(read_records(spark, data_dir)))


def page_importance(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Run PageRank on the site's page transitions to show where failures matter most."""
    return page_rank.rank_pages(
        page_rank.count_page_transitions(read_records(spark, data_dir), site)
    )


def failing_page_impact(
    spark: SparkSession, data_dir: str, site: str = SITE
) -> DataFrame:
    """Weight pages that return errors by their importance to prioritize fixes."""
    return page_rank.compute_failure_impact(
        read_records(spark, data_dir), page_importance(spark, data_dir, site)
    )


def automated_client_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each client is to be a crawler or script, using a model trained on labelled clients."""
    return automated_clients.score_clients(
        read_records(spark, data_dir), read_table(spark, data_dir, "client_labels")
    )


def incident_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each five-minute window for incident likelihood, using a model trained on the incident log."""
    return incidents.score_windows(
        read_records(spark, data_dir), read_table(spark, data_dir, "incidents")
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly requests from earlier days and return forecast and actual counts."""
    return forecast.forecast_last_day(read_records(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by behaviour."""
    return segments.segment_clients(read_records(spark, data_dir))


def url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates by normalizing IDs and slugs in URLs, and summarize traffic per template."""
    return routes.template_summary(read_records(spark, data_dir))


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits, errors and mean response size per inferred route and five-minute window."""
    return routes.by_template(read_records(spark, data_dir))
