"""Rebuild stored traffic metrics and trends from the raw store for a date range."""

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from hitloom import schemas
from hitloom.operators import metrics, trends
from hitloom.operators.windows import with_window
from hitloom.settings import DEFAULTS, Settings
from hitloom.stores.metrics import window_table
from hitloom.stores.raw import raw_store
from hitloom.stores.tables import ParquetTable, WriteResult


def traffic_trends_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of per-window traffic with moving averages and spike flags."""
    return window_table(spark, path, schemas.struct(schemas.TRAFFIC, schemas.TRENDS))


def rebuild_days(
    raw_df: DataFrame,
    metrics_path: str,
    first_day: date,
    last_day: date,
    settings: Settings = DEFAULTS,
) -> WriteResult:
    """Overwrite only the partitions from ``first_day`` to ``last_day`` (inclusive) at ``metrics_path``.

    A day in the range with no records is left empty.

    The moving averages of the first windows need windows from before the range. These are also
    computed from ``raw_df``, so ranges can be rebuilt in any order. Records are filtered on
    ``day_bucket`` to enable partition pruning; it must match the date of the record's timestamp.
    """
    start_day = _find_lookback_start_day(raw_df, first_day, settings)
    records_df = raw_df.filter(col("day_bucket").between(start_day, last_day))
    trends_df = trends.with_trends(metrics.traffic(records_df, settings), settings)
    in_range_df = trends_df.filter(col("window_start").cast("date") >= first_day)
    table = traffic_trends_table(raw_df.sparkSession, metrics_path)
    return table.replace_all(
        in_range_df, within=lambda day: f"{first_day}" <= day <= f"{last_day}"
    )


def rebuild_from_store(
    spark: SparkSession,
    raw_path: str,
    metrics_path: str,
    first_day: date,
    last_day: date,
    settings: Settings = DEFAULTS,
) -> WriteResult:
    """Run :func:`rebuild_days` on the raw store at ``raw_path``, reading only the required partitions."""
    raw_table = raw_store(spark, raw_path)
    days = [day for day in raw_table.files.partitions() if day <= f"{last_day}"]
    # Every stored day has at least one window, so frame - 1 earlier days cover the lookback.
    required_days = days[
        max(bisect_left(days, f"{first_day}") - (settings.frame - 1), 0) :
    ]
    return rebuild_days(
        raw_table.read(required_days), metrics_path, first_day, last_day, settings
    )


def _find_lookback_start_day(
    raw_df: DataFrame, first_day: date, settings: Settings
) -> date:
    """Return the day the first window's moving-average frame starts on, usually the day before ``first_day``."""
    lookback_size = settings.frame - 1
    day_col = col("day_bucket")
    for day_filter in (day_col == first_day - timedelta(days=1), day_col < first_day):
        windows_df = (
            with_window(raw_df.filter(day_filter), settings.window)
            .select("window_start", day_col)
            .distinct()
        )
        latest_windows = windows_df.orderBy(desc("window_start")).take(lookback_size)
        if len(latest_windows) == lookback_size:
            break
    return min((window.day_bucket for window in latest_windows), default=first_day)
