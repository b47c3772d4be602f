"""A day-ahead forecast of hourly requests, for capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    hour,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_element_at,
    when,
)

from hitloom.functions import measures
from hitloom.functions.columns import alias_columns, null_to_zero
from hitloom.functions.times import HOUR, start_of_day
from hitloom.operators.windows import with_day_bucket


def forecast_last_day(records: DataFrame) -> DataFrame:
    """Return actual and forecast request counts for all 24 hours of the latest date with records.

    The forecast models daily seasonality as the median for each hour over earlier dates, counting
    hours without requests as 0. Unlike the mean, the median is robust to past traffic spikes.
    """
    days = (
        with_day_bucket(records)
        .groupBy("day_bucket", hour("timestamp").alias("hour"))
        .agg(*alias_columns(request_count=measures.REQUEST_COUNT))
        .groupBy("day_bucket")
        .agg(
            map_from_entries(collect_list(struct("hour", "request_count"))).alias(
                "by_hour"
            )
        )
    )
    target_day = F.max("day_bucket").over(Window.partitionBy("hour"))
    is_target = col("day_bucket") == col("target_day")
    count = col("requests")
    return (
        days.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            "day_bucket",
            "hour",
            null_to_zero(try_element_at("by_hour", "hour")).alias("requests"),
        )
        .withColumn("target_day", target_day)
        .groupBy("hour", "target_day")
        .agg(
            *alias_columns(
                actual_requests=F.sum(when(is_target, count)),
                forecast_requests=null_to_zero(median(when(~is_target, count))),
            )
        )
        .select(
            (start_of_day(col("target_day")) + col("hour") * lit(HOUR)).alias(
                "hour_start"
            ),
            "actual_requests",
            "forecast_requests",
        )
    )
