"""The full consumer as a single query: each message is parsed once and written to every sink."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.functions.measures import (
    REQUEST_COUNT,
    TOTAL_BYTES,
    DECIMAL_TOTAL_BYTES,
    try_cast_long,
)
from hitloom.session import persisted
from hitloom.settings import DEFAULTS, Settings
from hitloom.sources.topics import stream_records
from hitloom.stores import raw
from hitloom.stores.metrics import window_day_partitioning
from hitloom.stores.search import DEFAULT_INDEX_OPTIONS, IndexOptions
from hitloom.stores.tables import WriteResult
from hitloom.streaming.live_report import LiveReport
from hitloom.streaming.raw_writers import make_archive_writer
from hitloom.streaming.runtime import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    await_termination,
    validate_store_checkpoint,
    start,
    start_foreach_batch,
)
from hitloom.streaming.traffic import traffic_store, make_traffic_writer


@dataclass(frozen=True)
class Sinks:
    """The application's output locations, in addition to the console. A sink without a location is disabled.

    Attributes:
        archive: All requests, partitioned by day.
        traffic: Traffic metrics per window.
        report: The wide report with averages and spike flags.
        index: The report's documents, at an ``elasticsearch://`` location or in a directory.
    """

    archive: str | None = None
    traffic: str | None = None
    report: str | None = None
    index: str | None = None
    index_options: IndexOptions = DEFAULT_INDEX_OPTIONS

    def __post_init__(self) -> None:
        if self.index and not self.report:
            raise ValueError(
                "the index is fed from the report, which needs a location too"
            )


def start_console(
    spark: SparkSession, topic: str, checkpoint: str, pace: Pace = DEFAULT_STREAM_CONFIG
) -> StreamingQuery:
    """Print the first records of each micro-batch, to monitor a topic without storing anything."""
    records = stream_records(spark, topic, pace.max_rows).select(
        *schemas.STORED_RECORD.names
    )
    # Spark's console sink would collect the whole batch in order to print its first rows.
    return start(
        spark,
        records.writeStream.foreachBatch(lambda batch_df, _: batch_df.show()),
        checkpoint,
        pace,
    )


def start_application(
    spark: SparkSession,
    topic: str,
    sinks: Sinks,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Show each micro-batch's records and write them to all sinks. If one fails, the batch is replayed for all."""
    writers = {}
    if sinks.archive:
        writers[sinks.archive] = make_archive_writer(spark, sinks.archive, pace)
    if sinks.traffic:
        writers[sinks.traffic] = make_traffic_writer(
            spark, sinks.traffic, pace, settings
        )
    if sinks.report:
        live_report = LiveReport(
            spark, sinks.report, settings, pace.period, sinks.index, sinks.index_options
        )
        writers[sinks.report] = live_report.add
    for store in writers:
        validate_store_checkpoint(spark, store, checkpoint)

    def write_to_sinks(batch_df: DataFrame, batch_id: int) -> WriteResult:
        with persisted(batch_df) as records:
            count = records.count()
            records.show()
            for write in writers.values():
                write(records, batch_id)
        return WriteResult(count)

    stream = stream_records(spark, topic, pace.max_rows).select(
        *schemas.ARCHIVED_RECORD.names
    )
    return start_foreach_batch("application", stream, write_to_sinks, checkpoint, pace)


def run_application(
    spark: SparkSession,
    topic: str,
    sinks: Sinks,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> None:
    """Start the application and await termination. An error in any sink stops the query and is raised."""
    await_termination(
        start_application(spark, topic, sinks, checkpoint, pace, settings)
    )


def reconcile_daily_totals(spark: SparkSession, sinks: Sinks) -> DataFrame:
    """Return daily totals from the archive and the traffic store, which should match after every batch."""
    archive_by_day = raw.archive(spark, sinks.archive).read().groupBy("day_bucket")
    traffic_by_day = (
        traffic_store(spark, sinks.traffic)
        .read()
        .groupBy(*alias_columns(**window_day_partitioning()))
    )
    raw_totals = alias_columns(raw_rows=REQUEST_COUNT, raw_bytes=TOTAL_BYTES)
    metric_totals = alias_columns(
        window_count="count(*)",
        metric_requests="sum(request_count)",
        metric_bytes=try_cast_long(f"sum({DECIMAL_TOTAL_BYTES})"),
        metric_errors="sum(error_count)",
    )
    return archive_by_day.agg(*raw_totals).join(
        traffic_by_day.agg(*metric_totals), "day_bucket", "full"
    )
