"""Running aggregates over a stream of records, held in Spark's state store.

Cost scales with batch size: each batch updates the state of its own keys and upserts only those rows.
By default there is no watermark, so late records are always counted and state is never evicted. Set
``Settings.horizon`` to bound the state of a long-running job.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.functions.measures import (
    ERROR_RATE,
    ERROR_COUNT,
    MEAN_BYTES,
    REQUEST_COUNT,
)
from hitloom.functions.times import format_duration, from_instant, to_instant
from hitloom.operators.metrics import DIMENSIONS, dimension
from hitloom.operators.visitors import visitor_sketch
from hitloom.settings import DEFAULTS, Settings
from hitloom.stores.metrics import window_store
from hitloom.stores.tables import KeyedTable
from hitloom.streaming.runtime import DEFAULT_STREAM_CONFIG, Pace, start_upserts


def with_event_window(
    records: DataFrame,
    duration: timedelta,
    watermark_delay: timedelta | None,
    slide: timedelta | None = None,
) -> DataFrame:
    """Drop records without a timestamp and add an event-time ``window``, with an optional watermark to evict state."""
    df = records.filter(isnotnull("timestamp")).withColumn(
        "event_time", to_instant(col("timestamp"))
    )
    if watermark_delay is not None:
        df = df.withWatermark("event_time", format_duration(watermark_delay))
    return df.withColumn(
        "window",
        window(
            "event_time", format_duration(duration), format_duration(slide or duration)
        ),
    )


def window_bounds() -> dict[str, Column]:
    """Return ``window_start`` and ``window_end`` expressions for the column added by :func:`with_event_window`."""
    return {
        "window_start": from_instant(col("window.start")),
        "window_end": from_instant(col("window.end")),
    }


def breakdown_store(spark: SparkSession, store: str) -> KeyedTable:
    """Return the output table of :func:`start_breakdowns`."""
    return window_store(spark, store, schemas.BREAKDOWN, "dimension", "dimension_value")


def start_breakdowns(
    records: DataFrame,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain the path, browser, network and method breakdowns in one long-format table, without join fan-out."""
    pairs = (
        struct(
            *alias_columns(
                dimension=lit(name), dimension_value=dimension(name, settings)
            )
        )
        for name in DIMENSIONS
    )
    breakdowns = (
        with_event_window(records, settings.window, settings.horizon)
        .select("window", "status", "bytes", inline(array(*pairs)))
        .groupBy("window", "dimension", "dimension_value")
        .agg(
            *alias_columns(
                request_count=REQUEST_COUNT,
                avg_bytes=MEAN_BYTES,
                error_count=ERROR_COUNT,
            )
        )
        .withColumns(window_bounds())
    )
    return start_upserts(
        "breakdowns",
        breakdowns,
        breakdown_store(records.sparkSession, store),
        checkpoint,
        pace,
    )


def error_rate_store(spark: SparkSession, store: str) -> KeyedTable:
    """Return the output table of :func:`start_sliding_error_rate`."""
    return window_store(spark, store, schemas.ERROR_RATE)


def start_sliding_error_rate(
    records: DataFrame,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain the error rate as a ratio of sums over ``settings.frame`` windows, sliding by one window."""
    rates = (
        with_event_window(
            records,
            settings.window * settings.frame,
            settings.horizon,
            slide=settings.window,
        )
        .groupBy("window")
        .agg(*alias_columns(request_count=REQUEST_COUNT, error_count=ERROR_COUNT))
        .withColumns({**window_bounds(), "error_rate": expr(ERROR_RATE)})
    )
    return start_upserts(
        "error rate",
        rates,
        error_rate_store(records.sparkSession, store),
        checkpoint,
        pace,
    )


def client_alert_store(spark: SparkSession, store: str) -> KeyedTable:
    """Return the output table of :func:`start_client_rate_alerts`."""
    return window_store(spark, store, schemas.CLIENT_ALERT, "ip")


def start_client_rate_alerts(
    records: DataFrame,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Raise an alert as soon as a client exceeds ``settings.client_limit`` in a window, and keep it up to date."""
    alerts = (
        with_event_window(
            records.filter(isnotnull("ip")), settings.window, settings.horizon
        )
        .groupBy("window", "ip")
        .agg(*alias_columns(request_count=REQUEST_COUNT, error_count=ERROR_COUNT))
        .filter(col("request_count") > settings.client_limit)
        .withColumns({**window_bounds(), "ip_class": dimension("ip_class", settings)})
    )
    return start_upserts(
        "client alerts",
        alerts,
        client_alert_store(records.sparkSession, store),
        checkpoint,
        pace,
    )


def visitor_estimate_store(spark: SparkSession, store: str) -> KeyedTable:
    """Return the output table of :func:`start_visitor_estimates`."""
    return window_store(spark, store, schemas.VISITOR_ESTIMATE, "ip_class")


def start_visitor_estimates(
    records: DataFrame,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Estimate distinct IP addresses per window and network class. Each group's state is one small HLL sketch."""
    estimates = (
        with_event_window(records, settings.window, settings.horizon)
        .groupBy("window", dimension("ip_class", settings).alias("ip_class"))
        .agg(
            *alias_columns(
                ip_requests=REQUEST_COUNT,
                approx_unique_ips=hll_sketch_estimate(visitor_sketch()),
            )
        )
        .withColumns(window_bounds())
    )
    table = visitor_estimate_store(records.sparkSession, store)
    return start_upserts("visitor estimates", estimates, table, checkpoint, pace)
