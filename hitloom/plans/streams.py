"""The streaming jobs, run over a replay of a dataset's feed. Each returns the store that it leaves.

The feed arrives in instalments. After each one the job is started, works off what is new and
stops, so every query here also resumes from its checkpoint. A replay is a backlog, so the cap on a
batch, which protects a live job's latency, is off: at 10,000 rows a batch the cluster would stand idle.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions.text import decode_utf8
from hitloom.functions.times import DAY
from hitloom.sources.dataset import read_records, read_table
from hitloom.sources.replay import Replay
from hitloom.sources.topics import FolderTopic, stream_records
from hitloom.stores import raw
from hitloom.stores.tables import KeyedTable
from hitloom.streaming import (
    aggregates,
    alerts,
    application,
    batch_reports,
    live_report,
    raw_writers,
    shipper,
    traffic,
)
from hitloom.streaming.runtime import Pace
from hitloom.workspace import new_scratch_path, temporary_folder

# Without a cap on a batch, files need only be small enough to spread an instalment over the tasks.
_ROWS_PER_FILE = 25_000


@contextmanager
def _replay_context(
    rows: DataFrame, order: Column, instalments: int = 3
) -> Iterator[tuple[Replay, str, Pace]]:
    """A replay of the rows, a checkpoint that lasts as long, and the pace of one batch per instalment."""
    with temporary_folder(rows.sparkSession, "replay") as folder:
        replay = Replay(rows, order, folder, instalments, _ROWS_PER_FILE)
        # An instalment spans hours, so the jobs file their running sums by day.
        yield replay, f"{folder}/checkpoint", Pace(
            interval=None, max_rows=None, period=DAY
        )


def _consume_topic(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    store: str | application.Sinks,
) -> None:
    with _replay_context(
        read_table(spark, data_dir, "log_messages"), col("broker_time")
    ) as (replay, checkpoint, pace):
        for _ in replay.deliveries():
            start(spark, replay.inbox, store, checkpoint, pace).awaitTermination()


def _run_batch_analysis(
    spark: SparkSession, data_dir: str, analysis: batch_reports.BatchAnalysis
) -> DataFrame:
    """One job analyses any number of batches side by side, so the topic is delivered in just two halves."""
    store = new_scratch_path(spark, "batches")
    messages = read_table(spark, data_dir, "log_messages")
    with _replay_context(
        messages, batch_reports.DEFAULT_BATCHING.batch_id(), instalments=2
    ) as (replay, checkpoint, pace):
        for _ in replay.deliveries():
            analysis.start(
                spark, replay.inbox, store, checkpoint, pace
            ).awaitTermination()
    return analysis.read(spark, store)


def _build_upserted_raw_store(spark: SparkSession, data_dir: str) -> KeyedTable:
    path = new_scratch_path(spark, "raw-store")
    store = raw.raw_store(spark, path)
    store.merge(read_table(spark, data_dir, "raw_logs"))
    _consume_topic(spark, data_dir, raw_writers.start_raw_upsert, path)
    return store


def _consume_records(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *fields: str,
) -> str:
    store = new_scratch_path(spark, "stream")
    records = read_records(spark, data_dir).select("received_at", *fields)
    with _replay_context(records, col("received_at")) as (replay, checkpoint, pace):
        stream = replay.stream()
        for _ in replay.deliveries():
            start(stream, store, checkpoint, pace).awaitTermination()
    return store


def publish_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the log files' lines to a topic, and return the published messages as text."""
    topic = f"{new_scratch_path(spark, 'topics')}/{shipper.DEFAULT_TOPIC}"
    with _replay_context(
        read_table(spark, data_dir, "access_lines"), col("line_id")
    ) as (replay, checkpoint, pace):
        for _ in replay.deliveries():
            shipper.start_shipper(
                spark, replay.inbox, topic, checkpoint, pace, numbered=True
            ).awaitTermination()
    text = (decode_utf8(col(name)).alias(name) for name in ("msg_key", "payload"))
    return FolderTopic(spark, topic).read().select("line_id", "topic", *text)


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide report of each batch of 10,000 offsets on its own, with averages over its rows."""
    return _run_batch_analysis(spark, data_dir, batch_reports.REPORTS)


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index that results when batch reports are written under their windows' latest event times."""
    return _run_batch_analysis(spark, data_dir, batch_reports.INDEX)


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch of 10,000 offsets: messages read, records parsed and rejected, and report rows."""
    return _run_batch_analysis(spark, data_dir, batch_reports.LEDGER)


def stream_metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide report over whole windows, with averages and flags, kept current as the topic is consumed."""
    store = new_scratch_path(spark, "live-report")
    _consume_topic(spark, data_dir, live_report.start_live_report, store)
    return live_report.LiveReport(spark, store).read()


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the raw store after the topic's records were written to it under its primary key."""
    return _build_upserted_raw_store(spark, data_dir).read()


def compact_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw store after streamed upserts, and return every row that its files then hold."""
    store = _build_upserted_raw_store(spark, data_dir)
    store.compact()
    return store.files.read().select(*store.schema.names)


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """An archive of every request in the topic, filed by day."""
    store = new_scratch_path(spark, "archive")
    _consume_topic(spark, data_dir, raw_writers.start_raw_archive, store)
    return raw.archive(spark, store).read()


def stream_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the console, the archive and the metrics together, and return the two stores' daily totals."""
    sinks = application.Sinks(
        archive=new_scratch_path(spark, "archive"),
        traffic=new_scratch_path(spark, "traffic"),
    )
    _consume_topic(spark, data_dir, application.start_application, sinks)
    return application.reconcile_daily_totals(spark, sinks)


def stream_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the console, the live report and its search index, and return each document with its window's rows."""
    sinks = application.Sinks(
        report=new_scratch_path(spark, "live-report"),
        index=new_scratch_path(spark, "index"),
    )
    _consume_topic(spark, data_dir, application.start_application, sinks)
    live = live_report.LiveReport(spark, sinks.report, index=sinks.index)
    sizes = live.read().groupBy("window_start").agg(count("*").alias("report_rows"))
    return (
        live.index.read()
        .join(sizes, "window_start", "left")
        .select(*schemas.DOCUMENT.names, "report_rows")
    )


def stream_files_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the log files to a topic, consume it, and return the spike alerts that stand at the end."""
    store = new_scratch_path(spark, "alerts")
    with (
        _replay_context(
            read_table(spark, data_dir, "access_lines"), col("line_id")
        ) as (replay, checkpoint, pace),
        temporary_folder(spark, "topics") as topics,
    ):
        topic = f"{topics}/{shipper.DEFAULT_TOPIC}"
        shipped = f"{checkpoint}/shipper"
        consumed = f"{checkpoint}/alerts"
        records = stream_records(spark, topic)
        for _ in replay.deliveries():
            shipper.start_shipper(
                spark, replay.inbox, topic, shipped, pace, numbered=True
            ).awaitTermination()
            alerts.start_spike_alerts(records, store, consumed, pace).awaitTermination()
    return alerts.standing_alerts(spark, store)


class DrillFailure(RuntimeError):
    """The failure that a recovery drill causes on purpose."""


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: stop the traffic job once, fail it once, and return the store that it ends with.

    The failure comes at the worst moment, after a batch is stored and before its progress is saved.
    """
    store = new_scratch_path(spark, "traffic")

    def fail(batch_id: int) -> None:
        raise DrillFailure(f"batch {batch_id} is stored but will not be committed")

    with _replay_context(
        read_table(spark, data_dir, "log_messages"), col("broker_time")
    ) as (replay, checkpoint, pace):
        records = stream_records(spark, replay.inbox)
        deliveries = replay.deliveries()
        for after_write in (None, fail, None):
            next(deliveries, None)
            query = traffic.start_running_traffic(
                records, store, checkpoint, pace, after_write=after_write
            )
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                if DrillFailure.__name__ not in str(error):
                    raise
    return traffic.traffic_store(spark, store).read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic of each window, emitted once when its ten-minute allowance for late records has passed."""
    store = _consume_records(
        spark,
        data_dir,
        traffic.start_closed_windows,
        "timestamp",
        "ip",
        "status",
        "bytes",
    )
    return traffic.closed_window_table(spark, store).read()


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record feed with every record once, however often it was delivered."""
    store = _consume_records(
        spark,
        data_dir,
        raw_writers.start_drop_replays,
        "record_id",
        *schemas.RECORD.names,
    )
    return raw_writers.distinct_feed(spark, store).read()


def stream_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The path, browser, network and method breakdowns of each window, in one long table."""
    fields = ("timestamp", "ip", "method", "url", "status", "bytes", "user_agent")
    store = _consume_records(spark, data_dir, aggregates.start_breakdowns, *fields)
    return aggregates.breakdown_store(spark, store).read()


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error rate over fifteen minutes, at every five-minute mark."""
    store = _consume_records(
        spark, data_dir, aggregates.start_sliding_error_rate, "timestamp", "status"
    )
    return aggregates.error_rate_store(spark, store).read()


def stream_client_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clients that sent more than twenty requests within a five-minute window."""
    store = _consume_records(
        spark,
        data_dir,
        aggregates.start_client_rate_alerts,
        "timestamp",
        "ip",
        "status",
    )
    return aggregates.client_alert_store(spark, store).read()


def stream_visitor_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors per window and network class, from state that doesn't grow with the visitors."""
    store = _consume_records(
        spark, data_dir, aggregates.start_visitor_estimates, "timestamp", "ip"
    )
    return aggregates.visitor_estimate_store(spark, store).read()
