"""Traffic time series for dashboards."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from hitloom.functions import measures
from hitloom.functions.columns import alias_columns, null_to_zero
from hitloom.functions.requests import status_class
from hitloom.functions.times import DAY, HOUR, start_of_day, intervals_between
from hitloom.operators.trends import with_series_lookback
from hitloom.operators.windows import with_hour, with_window
from hitloom.settings import DEFAULTS, Settings


def rollup(records: DataFrame) -> DataFrame:
    """Aggregate traffic at hourly, daily and overall grain.

    Unique visitor counts aren't additive, so each grain is rolled up from the finer one while still grouped by IP.
    """
    merge_aggs = alias_columns(**measures.MERGE_AGGS)

    def aggregate_grain(
        by_visitor: DataFrame, grain: str, *period_cols: str
    ) -> DataFrame:
        period_totals = by_visitor.groupBy(*period_cols).agg(
            *merge_aggs, *alias_columns(unique_visitors="count(ip)")
        )
        # A global aggregation returns one row even for empty input, with null sums.
        filled_totals = period_totals.fillna(0, ["request_count", "error_count"])
        error_rate = alias_columns(error_rate=measures.ERROR_RATE)
        return filled_totals.select(
            lit(grain).alias("grain"),
            *period_cols,
            *measures.LOAD_AGGS,
            *error_rate,
            "unique_visitors",
        )

    windowed_records = with_window(records, HOUR, name="period_start")
    hourly = windowed_records.groupBy("period_start", "ip").agg(
        *alias_columns(**measures.PARTIAL_AGGS)
    )
    daily = hourly.groupBy(
        start_of_day(col("period_start")).alias("period_start"), "ip"
    ).agg(*merge_aggs)
    overall = daily.groupBy("ip").agg(*merge_aggs)
    return (
        aggregate_grain(hourly, "hour", "period_start")
        .unionByName(aggregate_grain(daily, "day", "period_start"))
        .unionByName(aggregate_grain(overall, "all"), allowMissingColumns=True)
    )


def fill_missing_windows(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Zero-fill the missing windows of every day present in the series.

    ``silent_windows`` is the number of windows since the last non-empty one. Each non-empty window generates
    rows for the preceding gap within its day, and the last one of a day also fills the rest of that day.
    """
    window_start = col("window_start")
    step = lit(settings.window)
    slot = col("slot")
    previous_start = col("previous")

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {"previous": lag(window_start).over(window_spec)}

    is_last_of_day = (
        lead(window_start)
        .over(Window.partitionBy(start_of_day(window_start)).orderBy(window_start))
        .isNull()
    )
    first_slot = greatest(previous_start + step, start_of_day(window_start))
    last_slot = when(
        col("ends_day"), start_of_day(window_start) + lit(DAY) - step
    ).otherwise(window_start)
    last_nonempty_start = when(slot < window_start, previous_start).otherwise(
        window_start
    )
    metric_cols = ("request_count", "error_count", "total_bytes")
    return (
        with_series_lookback(
            series.withColumn("ends_day", is_last_of_day), build_lag_columns, depth=1
        )
        .withColumn("slot", explode(sequence(first_slot, last_slot, step)))
        .select(
            slot.alias("window_start"),
            *(
                null_to_zero(when(slot == window_start, col(name))).alias(name)
                for name in metric_cols
            ),
            intervals_between(last_nonempty_start, slot, settings.window).alias(
                "silent_windows"
            ),
        )
    )


def compare_day_over_day(series: DataFrame) -> DataFrame:
    """Compare each window with the one exactly 24 hours earlier, using zero counts if that window is missing."""
    window_start = col("window_start")
    time_of_day_window = Window.partitionBy(
        window_start - start_of_day(window_start)
    ).orderBy(window_start)

    def get_previous_day_value(name: str) -> Column:
        has_previous_day = lag(window_start).over(
            time_of_day_window
        ) == window_start - lit(DAY)
        return when(has_previous_day, lag(name).over(time_of_day_window)).otherwise(0)

    return series.select(
        window_start,
        "request_count",
        "error_count",
        *alias_columns(
            previous_requests=get_previous_day_value("request_count"),
            previous_errors=get_previous_day_value("error_count"),
        ),
    ).withColumn("request_ratio", try_divide("request_count", "previous_requests"))


def status_mix(records: DataFrame) -> DataFrame:
    """Compute the request count, request share and most frequent status per hour and status class."""
    status, count = col("status"), col("count")
    top_status = min_by(status, when(status.isNotNull(), struct(-count, status)))
    share = col("request_count") / F.sum("request_count").over(
        Window.partitionBy("hour_start")
    )
    return (
        with_hour(records)
        .groupBy("hour_start", status)
        .count()
        .groupBy("hour_start", status_class(status).alias("status_class"))
        .agg(*alias_columns(request_count=F.sum(count), top_status=top_status))
        .select(
            "hour_start",
            "status_class",
            "request_count",
            share.alias("request_share"),
            "top_status",
        )
    )
