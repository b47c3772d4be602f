"""Tests for streaming jobs: late data, restarts, failures and batch replays."""

import logging
import os
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hitloom import DEFAULTS, Settings, schemas
from hitloom.plans import shared_sql, streams
from hitloom.sources.topics import FolderTopic
from hitloom.stores import raw
from hitloom.stores.tables import ParquetTable
from hitloom.streaming import application, shipper
from hitloom.streaming.catalog import STREAM_JOBS
from hitloom.streaming.live_report import LiveReport
from hitloom.streaming.runtime import Pace
from hitloom.workspace import Folder
from tests.builders import (
    at,
    add_stream_file,
    log_line,
    message,
    records,
    request,
    values,
)
from tests.comparison import connect_duckdb

ONCE = Pace(interval=None, max_rows=None, state_partitions=2)


class StreamJobHarness:
    """Test harness that runs a streaming job with its own source, store and checkpoint."""

    def __init__(self, spark, folder, job, settings=DEFAULTS, pace=ONCE):
        self._spark = spark
        self._job = STREAM_JOBS[job]
        self._settings = settings
        self._pace = pace
        self.source = folder / "source"
        self.store = folder / "store"
        self.checkpoint = folder / "checkpoint"
        self._offset = 0

    def publish(self, *payloads):
        add_stream_file(
            self.source,
            schemas.MESSAGE,
            [message(self._offset + n, text) for n, text in enumerate(payloads)],
        )
        self._offset += len(payloads)

    def start(self):
        locations = map(str, (self.source, self.store, self.checkpoint))
        return self._job.start(self._spark, *locations, self._pace, self._settings)

    def consume(self, *payloads):
        """Publish the payloads, if any, and run the job until all available input is processed."""
        if payloads:
            self.publish(*payloads)
        query = self.start()
        query.awaitTermination()
        return query

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between a batch's write and its commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def stored(self, *columns):
        return values(self._job.read(self._spark, str(self.store)), *columns)


# The input is two batches in one window: clients a and b plus a malformed line, then a and c.
# Maps each job to the output columns to check and the rows expected with exactly-once processing.
EXPECTED_DEDUPLICATED_COUNTS = {
    "report": (("request_count", "unique_visitors"), [(4, 3)]),
    "batch-reports": (("request_count", "unique_visitors"), [(4, 3)]),
    "index": (("timestamp", "request_count"), [(at("00:02"), 4)]),
    "ledger": (("message_count", "rejected_count"), [(5, 1)]),
    "traffic": (("request_count", "unique_visitors"), [(4, 3)]),
    "breakdowns": (("request_count",), [4] * 4),
    "error-rate": (("request_count", "error_rate"), [(4, 0.25)] * 3),
    "visitors": (("ip_requests", "approx_unique_ips"), [(4, 3)]),
    "spike-alerts": (("kind", "observed"), [("bandwidth", 400), ("error", 1)]),
    "client-alerts": (("ip", "request_count"), [("a", 2)]),
    "raw-store": (("ip", "status"), [("a", 500), ("b", 200), ("c", 200)]),
    "archive": (("msg_offset",), [0, 1, 3, 4]),
}


@pytest.mark.parametrize("job", EXPECTED_DEDUPLICATED_COUNTS)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, job):
    harness = StreamJobHarness(
        spark, tmp_path, job, Settings(client_limit=1), replace(ONCE, compact_every=1)
    )
    harness.consume(log_line(ip="a"), log_line("00:01", ip="b"), "junk")
    harness.consume(log_line(ip="a", status=500), log_line("00:02", ip="c"))
    harness.lose_last_commit()
    assert harness.consume().recentProgress[0].batchId == 1
    columns, expected = EXPECTED_DEDUPLICATED_COUNTS[job]
    assert harness.stored(*columns) == expected


def test_deduplicates_across_batches_and_crashes(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "drop-replays")
    for ids in ([1, 1, 2], [2, 3, 3]):
        add_stream_file(
            harness.source,
            schemas.RECEIVED_RECORD,
            [request(None, record_id=record_id) for record_id in ids],
        )
        harness.consume()
    harness.lose_last_commit()
    harness.consume()
    assert harness.stored("record_id") == [1, 2, 3]


def test_deduplication_reads_first_batch_once_and_can_replay_it(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "drop-replays")
    add_stream_file(
        harness.source,
        schemas.RECEIVED_RECORD,
        [request(record_id=record_id) for record_id in (1, 1, 2)],
    )
    assert harness.consume().recentProgress[0].numInputRows == 3
    harness.lose_last_commit()
    harness.consume()
    assert harness.stored("record_id") == [1, 2]


@pytest.mark.parametrize(
    "first_batch, kept",
    [
        ([], []),
        ([request(received_at=None)], []),
        ([request(record_id=None, url=None)] * 2, [(None, None)]),
        ([request("00:01", url="/later"), request(url="/earlier")], [(0, "/later")]),
    ],
    ids=["empty", "no arrival", "no id", "reused id"],
)
def test_deduplication_continues_after_edge_case_first_batch(
    spark, tmp_path, first_batch, kept
):
    harness = StreamJobHarness(spark, tmp_path, "drop-replays")
    add_stream_file(harness.source, schemas.RECEIVED_RECORD, first_batch)
    harness.consume()
    assert harness.stored("record_id", "url") == kept
    add_stream_file(harness.source, schemas.RECEIVED_RECORD, [request(record_id=7)])
    harness.consume()
    assert harness.stored("record_id", "url") == [*kept, (7, "/a")]


def test_late_record_updates_only_its_window_and_next_two(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "report")
    starts = [
        "2023-12-01 00:00",
        "00:00",
        "00:05",
        "13:00",
        "2024-01-09 00:00",
        "2024-01-09 00:05",
    ]
    harness.consume(*map(log_line, starts))
    files_before = set((harness.store / "report").rglob("*.parquet"))
    harness.consume(*[log_line("00:06")] * 9)
    averages = [
        row[1:]
        for row in harness.stored(
            "window_start", "avg_requests_ma3", "is_traffic_spike"
        )
    ]
    assert averages == [
        (1, False),
        (1, False),
        (4, True),
        (4, False),
        (4, False),
        (1, False),
    ]
    assert len({file.parent for file in files_before if file.exists()}) == 3


@pytest.mark.parametrize("job", ["report", "batch-reports", "traffic", "spike-alerts"])
def test_batch_with_only_invalid_messages_writes_no_rows(spark, tmp_path, job):
    harness = StreamJobHarness(spark, tmp_path, job)
    harness.consume("junk", None)
    assert harness.stored() == []


def test_alert_is_retracted_when_late_data_raises_baseline(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "spike-alerts")
    baseline_lines = [
        log_line("2023-12-25 10:00", bytes=0),
        log_line("2023-12-31 23:55", bytes=0),
    ]
    harness.consume(*baseline_lines, *[log_line("00:00", bytes=0)] * 10)
    assert harness.stored("window_start", "kind", "observed", "threshold") == [
        (at("00:00"), "traffic", 10, 8)
    ]
    harness.consume(*baseline_lines[:1] * 5)
    assert harness.stored() == []


def test_raw_store_keeps_latest_arrival_when_read_out_of_order(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, "raw-store", pace=replace(ONCE, compact_every=1)
    )
    for url, arrival in (("/last", "00:09"), ("/first", "00:01"), ("/second", "00:02")):
        add_stream_file(
            harness.source,
            schemas.MESSAGE,
            [message(0, log_line(url=url), broker_time=at(arrival))],
        )
        harness.consume()
    assert harness.stored("url") == ["/last"]


def test_window_is_emitted_and_evicted_ten_minutes_after_its_end(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "closed-windows")
    harness.consume(log_line("00:01", ip="a"), log_line("00:14:59"))
    assert harness.stored() == []
    harness.consume(
        log_line("00:02", ip="a"), log_line("00:03", ip="b"), log_line("00:15")
    )
    harness.lose_last_commit()
    query = harness.consume(log_line("00:04", ip="straggler"))
    assert harness.stored("window_start", "request_count", "unique_visitors") == [
        (at("00:00"), 3, 2)
    ]
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 2
    )


def test_closed_windows_drop_only_late_records(spark, dataset):
    closed_requests_sql = f"""
        SELECT *, max(timestamp) OVER (ORDER BY received_at, record_id) < window_end + INTERVAL 10 MINUTE AS is_timely
        FROM ({shared_sql.REQUESTS}) QUALIFY max(timestamp) OVER () >= window_end + INTERVAL 10 MINUTE"""

    def get_traffic_by_window(requests_sql):
        rows = (
            connect_duckdb(dataset)
            .sql(
                shared_sql.aggregate_per_window(
                    shared_sql.TRAFFIC_MEASURES, requests_sql
                )
            )
            .fetchall()
        )
        return {row[0]: row for row in rows}

    all_traffic = get_traffic_by_window(closed_requests_sql)
    on_time_traffic = get_traffic_by_window(
        f"FROM ({closed_requests_sql}) WHERE is_timely"
    )
    emitted = values(streams.stream_closed_windows(spark, dataset))
    starts = [row[0] for row in emitted]
    assert len(starts) == len(set(starts)) and set(on_time_traffic) <= set(
        starts
    ) <= set(all_traffic)
    for start, end, count, *measures in emitted:
        min_count = on_time_traffic[start][2] if start in on_time_traffic else 0
        assert min_count <= count <= all_traffic[start][2]
        if count == all_traffic[start][2]:
            assert (start, end, count, *measures) == all_traffic[start]


def test_watermark_bounds_running_aggregate_state(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, "visitors", Settings(horizon=timedelta(hours=1))
    )
    harness.consume(log_line("00:00"), log_line("01:30"), log_line("02:00"))
    query = harness.consume(log_line("00:00"), log_line("01:30"))
    assert harness.stored("window_start", "ip_requests") == [
        (at("00:00"), 1),
        (at("01:30"), 2),
        (at("02:00"), 1),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_interval_triggered_job_limits_batch_size_and_logs_batches(
    spark, tmp_path, caplog
):
    harness = StreamJobHarness(
        spark, tmp_path, "archive", pace=Pace(interval=timedelta(seconds=1), max_rows=2)
    )
    harness.publish(log_line(), log_line())
    harness.publish(log_line())
    with caplog.at_level(logging.INFO, "hitloom"):
        query = harness.start()
        query.processAllAvailable()
        query.stop()
    assert caplog.messages == [
        "archive: batch 0 succeeded, 2 rows written under 2024-01-01",
        "archive: batch 1 succeeded, 1 rows written under 2024-01-01",
    ]


def test_store_rejects_different_checkpoint(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "archive")
    harness.consume(log_line())
    harness.checkpoint = tmp_path / "another"
    with pytest.raises(ValueError, match="own checkpoint"):
        harness.start()


def test_store_rejects_different_partition_period(spark, tmp_path):
    (tmp_path / "store" / "tallies" / "period_300s=2024-01-01 00%3A00%3A00").mkdir(
        parents=True
    )
    hourly_report = LiveReport(
        spark, str(tmp_path / "store"), period=timedelta(hours=1)
    )
    with pytest.raises(
        ValueError, match="partitioned by period_300s, not by period_3600s"
    ):
        hourly_report.add(records(spark, [request()]), 0)


def test_application_stops_on_sink_failure_and_recovers_on_restart(
    spark, tmp_path, monkeypatch, capsys, caplog
):
    def failing_upsert(*_):
        raise OSError("disk full")

    add_stream_file(
        tmp_path / "topic",
        schemas.MESSAGE,
        [message(0, log_line(url="/shown")), message(1, log_line(status=500))],
    )
    sinks = application.Sinks(
        archive=str(tmp_path / "archive"), traffic=str(tmp_path / "traffic")
    )
    locations = [str(tmp_path / "topic"), sinks, str(tmp_path / "checkpoint")]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(raw.KeyedTable, "upsert", failing_upsert)
        application.run_application(
            spark, *locations, replace(ONCE, interval=timedelta(seconds=1))
        )
    assert (
        spark.streams.active == [] and "application: batch 0 failed" in caplog.messages
    )
    application.run_application(spark, *locations, ONCE)
    assert values(application.reconcile_daily_totals(spark, sinks)) == [
        (at("00:00").date(), 2, 200, 1, 2, 200, 1)
    ]
    assert "/shown" in capsys.readouterr().out


def test_shipper_publishes_each_line_of_each_new_file_once(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "archive")
    topic = str(tmp_path / "web-logs")
    harness.source.mkdir()

    def run_shipper():
        shipper.start_shipper(
            spark, str(harness.source), topic, str(harness.checkpoint), ONCE, key="k"
        ).awaitTermination()

    for name, text in (("a.log", "one\n\n\t two  words\r\none"), ("b.log", "three\n")):
        (harness.source / name).write_text(text)
        run_shipper()
    harness.lose_last_commit()
    run_shipper()
    published_df = FolderTopic(spark, topic).read()
    payloads = [b"one", b"one", b"three", b"two  words"]
    assert values(published_df, "topic", "msg_key", "payload") == [
        ("web-logs", b"k", payload) for payload in payloads
    ]
    assert len(set(values(published_df, "msg_partition", "msg_offset"))) == 4


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_late_log_file_with_old_mtime_is_shipped_once(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    locations = [str(tmp_path / name) for name in ("logs", "topic", "checkpoint")]
    for name, age_days in (("fresh", 0), ("restored", 30), ("latest", 0)):
        (tmp_path / "logs" / name).write_text(name)
        backdate(tmp_path / "logs" / name, age_days)
        shipper.start_shipper(spark, *locations, ONCE).awaitTermination()
    assert values(FolderTopic(spark, locations[1]).read(), "payload") == [
        b"fresh",
        b"latest",
        b"restored",
    ]


def test_late_topic_file_with_old_mtime_is_consumed_once(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "archive")
    harness.consume(log_line())
    harness.publish(log_line())
    backdate(harness.source / "1.parquet", 30)
    for _ in range(2):
        harness.consume()
    assert harness.stored("msg_offset") == [0, 1]


def test_large_log_file_is_consumed_in_batches_within_default_row_limit(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, "archive", pace=Pace(interval=None))
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(f"{log_line()}\n" * 25_000)
    locations = map(str, (tmp_path / "logs", harness.source, tmp_path / "shipped"))
    shipper.start_shipper(spark, *locations, ONCE).awaitTermination()
    assert [batch.numInputRows for batch in harness.consume().recentProgress] == [
        10_000,
        10_000,
        5_000,
    ]
    assert len(set(harness.stored("msg_partition", "msg_offset"))) == 25_000


def test_report_batch_io_does_not_grow_with_store_size(spark, tmp_path, monkeypatch):
    file_counts = Counter()
    listing_counts = Counter()
    original_read_folders = ParquetTable.read_folders
    original_names = Folder.names

    def counting_read(table, folders):
        df = original_read_folders(table, folders)
        file_counts[batch_id] += len(df.inputFiles())
        return df

    monkeypatch.setattr(ParquetTable, "read_folders", counting_read)
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listing_counts.update([batch_id]) or original_names(folder),
    )
    session = spark.newSession()
    # The input is too small to benefit from parallelism or these query optimizations.
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    for feature in (
        "adaptive.enabled",
        "codegen.wholeStage",
        "constraintPropagation.enabled",
    ):
        session.conf.set(f"spark.sql.{feature}", "false")
    live_report = LiveReport(session, str(tmp_path))
    for batch_id in range(20):
        live_report.add(
            records(
                session,
                [request(ip=f"late {batch_id}"), request(f"{batch_id + 1:02}:00")],
            ),
            batch_id,
        )
    assert len({file_counts[batch_id] for batch_id in range(6, 20)}) == 1 and set(
        listing_counts.values()
    ) == {1}
    assert values(live_report.read(), "unique_visitors") == [1] * 20 + [20]


@pytest.mark.parametrize(
    "job, name, rows",
    [("batch-reports", "batch reports", 2), ("index", "index documents", 1)],
)
def test_each_offset_range_is_logged_separately(
    spark, tmp_path, caplog, job, name, rows
):
    harness = StreamJobHarness(spark, tmp_path, job)
    payloads = {
        70_000: log_line(),
        79_999: log_line(url="/b"),
        80_000: "junk",
        90_000: log_line(),
    }
    add_stream_file(
        harness.source, schemas.MESSAGE, [message(*entry) for entry in payloads.items()]
    )
    with caplog.at_level(logging.INFO, "hitloom"):
        assert harness.consume().lastProgress.numInputRows == len(payloads)
    counts = {7: rows, 8: 0, 9: 1}
    assert caplog.messages[:-1] == [
        f"{name}: batch {n} succeeded, {counts[n]} rows written" for n in counts
    ]


def test_document_id_dropped_by_updated_batch_falls_back_to_earlier_batch(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, "index")

    def consume_and_read(*messages):
        add_stream_file(harness.source, schemas.MESSAGE, messages)
        harness.consume()
        return values(
            spark.read.parquet(str(harness.store / "documents")),
            "timestamp",
            "path",
            "request_count",
        )

    assert consume_and_read(
        message(0, log_line(url="/low")), message(10_000, log_line())
    ) == [(at("00:00"), "a", 1)]
    assert consume_and_read(message(10_001, log_line("00:01"))) == [
        (at("00:00"), "low", 1),
        (at("00:01"), "a", 2),
    ]


def test_application_reads_each_message_once_and_removes_stale_documents(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, "report")
    sinks = application.Sinks(
        **{
            name: str(tmp_path / name)
            for name in ("archive", "traffic", "report", "index")
        }
    )

    def run_and_count_input_rows():
        query = application.start_application(
            spark, str(harness.source), sinks, str(harness.checkpoint), ONCE
        )
        query.awaitTermination()
        return query.lastProgress.numInputRows

    for minute in ("00:01", "00:02"):
        harness.publish(
            log_line(minute, url="/b", bytes=2**63 - 1),
            log_line("00:00", url="/a"),
            "junk",
        )
        assert run_and_count_input_rows() == 3
    harness.lose_last_commit()
    assert run_and_count_input_rows() == 3
    documents = values(
        spark.read.parquet(sinks.index),
        "timestamp",
        "path",
        "request_count",
        "total_bytes",
    )
    assert documents == [(at("00:02"), "a", 4, None)]
    assert values(
        application.reconcile_daily_totals(spark, sinks), "raw_rows", "metric_requests"
    ) == [(4, 4)]
