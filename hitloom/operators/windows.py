"""Tumbling time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, to_date

from hitloom.functions.times import HOUR, format_duration, period_start


def with_window(
    df: DataFrame,
    duration: timedelta,
    *,
    time: str = "timestamp",
    name: str = "window_start",
) -> DataFrame:
    """Add the start of each row's clock-aligned window, dropping rows with a null timestamp."""
    return df.filter(isnotnull(time)).withColumn(name, period_start(time, duration))


def with_hour(df: DataFrame, *, time: str = "timestamp") -> DataFrame:
    """Add ``hour_start``, dropping rows with a null timestamp."""
    return with_window(df, HOUR, time=time, name="hour_start")


def with_day_bucket(records: DataFrame) -> DataFrame:
    """Add the partition date ``day_bucket``, dropping records with a null timestamp."""
    return records.filter(isnotnull("timestamp")).withColumn(
        "day_bucket", to_date("timestamp")
    )


def with_window_end(df: DataFrame, duration: timedelta) -> DataFrame:
    """Insert ``window_end`` after ``window_start``. Adding it last avoids shuffling an extra column."""
    columns = df.columns
    insert_index = columns.index("window_start") + 1
    window_end = expr(
        f"window_start + INTERVAL {format_duration(duration)} AS window_end"
    )
    return df.select(*columns[:insert_index], window_end, *columns[insert_index:])
