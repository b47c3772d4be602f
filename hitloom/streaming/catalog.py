"""Registry of streaming consumer jobs, with a common interface to start them and read their output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.settings import Settings
from hitloom.sources.topics import stream_folder, stream_records
from hitloom.stores import raw
from hitloom.streaming import (
    aggregates,
    alerts,
    batch_reports,
    live_report,
    raw_writers,
    traffic,
)
from hitloom.streaming.runtime import DEFAULT_STREAM_CONFIG, Pace

JobStarter = Callable[[SparkSession, str, str, str, Pace, Settings], StreamingQuery]
StoreReader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that keeps a store up to date.

    Attributes:
        purpose: Description of the store's contents.
        start: Starts the query, given a session, the source, store and checkpoint locations, a stream config and settings.
        read: Returns the store's current rows, given a session and the store location.
        pace: The job's default stream config, which callers may override.
    """

    purpose: str
    start: JobStarter
    read: StoreReader
    pace: Pace = DEFAULT_STREAM_CONFIG


def _on_topic_records(
    start_fn: Callable[[DataFrame, str, str, Pace, Settings], StreamingQuery],
) -> JobStarter:
    def start_job(spark, topic, store, checkpoint, pace, settings):
        return start_fn(
            stream_records(spark, topic, pace.max_rows),
            store,
            checkpoint,
            pace,
            settings,
        )

    return start_job


def _without_settings(
    start_fn: Callable[[SparkSession, str, str, str, Pace], StreamingQuery],
) -> JobStarter:
    return lambda spark, source, store, checkpoint, pace, _: start_fn(
        spark, source, store, checkpoint, pace
    )


def _start_drop_replays(
    spark: SparkSession, folder: str, store: str, checkpoint: str, pace: Pace
) -> StreamingQuery:
    records = stream_folder(spark, folder, schemas.RECEIVED_RECORD, pace.max_rows)
    return raw_writers.start_drop_replays(records, store, checkpoint, pace)


def _make_store_reader(open_store: Callable) -> StoreReader:
    return lambda spark, store: open_store(spark, store).read()


STREAM_JOBS = {
    "report": StreamJob(
        "the wide report with averages and flags; late records correct it",
        live_report.start_live_report,
        _make_store_reader(live_report.LiveReport),
    ),
    "batch-reports": StreamJob(
        "the wide report of each range of 10,000 offsets on its own",
        batch_reports.REPORTS.start,
        batch_reports.REPORTS.read,
    ),
    "index": StreamJob(
        "one batch report row for each latest event time",
        batch_reports.INDEX.start,
        batch_reports.INDEX.read,
    ),
    "ledger": StreamJob(
        "messages, records and rejects of each range of 10,000 offsets",
        batch_reports.LEDGER.start,
        batch_reports.LEDGER.read,
    ),
    "traffic": StreamJob(
        "traffic per window with exact visitors; late records correct it",
        _on_topic_records(traffic.start_running_traffic),
        _make_store_reader(traffic.traffic_store),
    ),
    "closed-windows": StreamJob(
        "traffic per window, written once when the window closes",
        _on_topic_records(traffic.start_closed_windows),
        _make_store_reader(traffic.closed_window_table),
    ),
    "breakdowns": StreamJob(
        "traffic per window by path, browser, network and method",
        _on_topic_records(aggregates.start_breakdowns),
        _make_store_reader(aggregates.breakdown_store),
    ),
    "error-rate": StreamJob(
        "the error rate over a sliding span of windows",
        _on_topic_records(aggregates.start_sliding_error_rate),
        _make_store_reader(aggregates.error_rate_store),
    ),
    "visitors": StreamJob(
        "estimated visitors per window and network class",
        _on_topic_records(aggregates.start_visitor_estimates),
        _make_store_reader(aggregates.visitor_estimate_store),
    ),
    "spike-alerts": StreamJob(
        "the traffic, error and bandwidth spikes that stand",
        _on_topic_records(alerts.start_spike_alerts),
        alerts.standing_alerts,
    ),
    "client-alerts": StreamJob(
        "the clients that exceeded the request limit in a window",
        _on_topic_records(aggregates.start_client_rate_alerts),
        _make_store_reader(aggregates.client_alert_store),
    ),
    "raw-store": StreamJob(
        "the last request of each day, second and address",
        _without_settings(raw_writers.start_raw_upsert),
        _make_store_reader(raw.raw_store),
        raw_writers.RAW_STORE_STREAM_CONFIG,
    ),
    "archive": StreamJob(
        "every request, by day",
        _without_settings(raw_writers.start_raw_archive),
        _make_store_reader(raw.archive),
    ),
    "drop-replays": StreamJob(
        "every record once; the source is a folder of records, not a topic",
        _without_settings(_start_drop_replays),
        _make_store_reader(raw_writers.distinct_feed),
    ),
}
