"""Feed health checks: parse failures, missing values, offset gaps and late data."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    shiftright,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructField

from hitloom import schemas
from hitloom.functions import log_format, measures
from hitloom.functions.columns import floor_div, alias_columns, null_to_zero
from hitloom.functions.times import intervals_between
from hitloom.operators import metrics, parsing
from hitloom.operators.ordering import with_lookback, with_running_max
from hitloom.operators.windows import with_hour, with_window
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize, temporary_folder


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return line counts by parse outcome and the event time range for each ``file_name``."""
    outcomes = (parsing.BLANK, parsing.PARSED, parsing.NO_MATCH, parsing.BAD_TIME)
    return (
        parsing.inspect_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(col("outcome") == outcome).alias(f"{outcome}_lines")
                for outcome in outcomes
            ),
            *alias_columns(
                first_time=measures.EARLIEST_TIME, last_time=measures.LATEST_TIME
            ),
        )
    )


def profile_data_quality(records: DataFrame) -> DataFrame:
    """Count null, empty, placeholder and distinct values per arrival day and record field."""
    # Use one value column per type to avoid casting numbers and timestamps to strings.
    value_col_by_type = {
        schemas.STRING: "text",
        schemas.INT: "number",
        schemas.LONG: "number",
        schemas.TIMESTAMP_NTZ: "time",
    }

    def build_field_struct(field: StructField) -> Column:
        value_exprs = dict.fromkeys(value_col_by_type.values(), "NULL") | {
            value_col_by_type[field.dataType]: field.name
        }
        return struct(*alias_columns(field_name=f"'{field.name}'", **value_exprs))

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("count"))))

    is_null = isnull("text") & isnull("number") & isnull("time")
    profile_aggs = alias_columns(
        row_count=F.sum("count"),
        null_count=count_rows_where(is_null),
        empty_count=count_rows_where(col("text") == ""),
        placeholder_count=count_rows_where(
            col("text").isin(log_format.NO_REQUEST, log_format.MISSING_VALUE)
        ),
        distinct_count=count_if(~is_null),
    )
    return (
        records.select(
            to_date("received_at").alias("arrival_day"),
            inline(array(*map(build_field_struct, schemas.RECORD))),
        )
        .groupBy("arrival_day", "field_name", "text", "number", "time")
        .count()
        .groupBy("arrival_day", "field_name")
        .agg(*profile_aggs)
    )


def find_offset_gaps(messages: DataFrame, block_bits: int = 13) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    A skewed partition can hold most of the topic, so it is scanned in blocks of ``2 ** block_bits`` offsets.
    """
    offset = col("msg_offset")

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "offset_before": lag(offset).over(window_spec),
            "time_before": lag("broker_time").over(window_spec),
        }

    lagged_messages = with_lookback(
        messages.select("msg_partition", offset, "broker_time"),
        build_lag_columns,
        depth=1,
        order=["msg_offset"],
        blocks=[shiftright(offset, block_bits), shiftright(offset, 2 * block_bits)],
        by=["msg_partition"],
    )
    previous_offset = col("offset_before")
    return lagged_messages.filter(offset - previous_offset > 1).select(
        "msg_partition",
        *alias_columns(
            first_missing=previous_offset + 1,
            last_missing=offset - 1,
            missing_count=offset - previous_offset - 1,
        ),
        "time_before",
        col("broker_time").alias("time_after"),
    )


def audit_late_records(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure lateness per window against the high-water mark, the maximum event time seen when a record arrived.

    ``after_close_count`` is the number of records that a stream with a ``settings.lateness`` watermark delay could drop.
    """
    event_time = col("timestamp")
    high_water_mark = col("high_mark")
    allowed_lateness = lit(settings.lateness)
    arrivals = records.filter(event_time.isNotNull()).select(
        "received_at", "record_id", event_time
    )
    window_close_time = col("window_start") + lit(settings.window) + allowed_lateness
    lateness_aggs = alias_columns(
        request_count=measures.REQUEST_COUNT,
        out_of_order_count=count_if(high_water_mark > event_time),
        late_count=count_if(high_water_mark - event_time > allowed_lateness),
        after_close_count=count_if(high_water_mark >= window_close_time),
        max_lateness_seconds=F.max(
            intervals_between(event_time, high_water_mark, timedelta(seconds=1))
        ),
    )
    with temporary_folder(records.sparkSession, "lateness") as temp_dir:
        arrivals_with_max = with_running_max(
            arrivals,
            "timestamp",
            ["received_at", "record_id"],
            "high_mark",
            f"{temp_dir}/ranges",
        )
        return materialize(
            with_window(arrivals_with_max, settings.window)
            .groupBy("window_start")
            .agg(*lateness_aggs)
        )


def ingest_lag(records: DataFrame) -> DataFrame:
    """Compute the distribution of ingestion lag (event time to arrival, in milliseconds) per arrival hour."""
    lag_micros = intervals_between(
        col("timestamp"), col("received_at"), timedelta(microseconds=1)
    )
    lag_aggs = alias_columns(
        record_count=measures.REQUEST_COUNT,
        over_ten_minutes="count_if(lag_ms > 10 * 60 * 1000)",
        **measures.percentile_exprs(
            "lag_ms", p50_lag_ms=0.5, p95_lag_ms=0.95, p99_lag_ms=0.99
        ),
        max_lag_ms="max(lag_ms)",
    )
    arrivals = with_hour(records.filter(isnotnull("timestamp")), time="received_at")
    return (
        arrivals.withColumn("lag_ms", floor_div(lag_micros, 1000))
        .groupBy("hour_start")
        .agg(*lag_aggs)
    )


def combined_traffic(
    feeds: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the named feeds and aggregate traffic per window, with a ``<name>_requests`` count for each feed."""
    tagged_feeds = (
        schemas.conform_to_schema(df, schemas.RECORD).withColumn("feed", lit(name))
        for name, df in feeds.items()
    )
    per_feed_aggs = {
        f"{name}_requests": count_if(col("feed") == name) for name in feeds
    }
    return metrics.aggregate_per_window(
        reduce(DataFrame.unionByName, tagged_feeds),
        {**measures.TRAFFIC_AGGS, **per_feed_aggs},
        settings,
    )
