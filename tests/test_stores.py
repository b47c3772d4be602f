"""Tests for tables with idempotent writes and the batch jobs that populate them."""

import gzip
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hitloom import schemas
from hitloom.jobs import bulk_loads, rebuild, recovery
from hitloom.jobs.backfill import Backfill
from hitloom.jobs.daily_load import DailyTraffic
from hitloom.operators import metrics, trends
from hitloom.operators.windows import with_day_bucket
from hitloom.session import session_options
from hitloom.sources.dataset import read_table
from hitloom.sources.log_files import restore_log_files
from hitloom.stores import raw
from hitloom.stores.metrics import document_store
from hitloom.stores.tables import (
    AppendOnlyTable,
    BatchedTable,
    RunningAggregateTable,
    KeyedTable,
    ParquetTable,
    WriteResult,
)
from tests.builders import at, make_lines_df, log_line, records, request, table, values

SCHEMA = schemas.struct(shelf=schemas.LONG, name=schemas.STRING, amount=schemas.LONG)


def make_stock_df(spark, *rows):
    return table(spark, SCHEMA, (dict(zip(SCHEMA.names, row)) for row in rows))


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, tmp_path / "table", SCHEMA, {"shelf": col("shelf")}, ["shelf", "name"]
    )


def test_compacts_only_partitions_upserted_since_last_compaction(
    spark, keyed, tmp_path
):
    keyed.upsert(make_stock_df(spark, (1, "a", 1), (2, "b", 1)), 0)
    keyed.upsert(make_stock_df(spark, (2, "b", 2)), 1)
    keyed.compact_upserts(before_batch=1)
    # Add a corrupt file so that any read of the already compacted partition fails.
    (tmp_path / "table/shelf=1/damaged.parquet").write_text("no footer")
    keyed.upsert(make_stock_df(spark, (3, "c", 1)), 2)
    keyed.upsert(make_stock_df(spark, (3, "c", 2)), 3)
    assert keyed.compact_upserts(before_batch=4) == WriteResult(2, ("2", "3"))
    assert values(keyed.files.read(["2", "3"])) == [
        (2, "b", 2, None),
        (3, "c", 2, None),
    ]
    assert keyed.compact_upserts(before_batch=5) == WriteResult(0)


def test_replayed_micro_batch_overwrites_only_its_own_rows(spark, tmp_path):
    batched_table = BatchedTable(
        spark, tmp_path / "table", SCHEMA, {"shelf": col("shelf")}
    )
    assert values(batched_table.read()) == []
    batched_table.add(make_stock_df(spark, (1, "a", 1)), 0)
    for _ in range(2):
        assert batched_table.add(
            make_stock_df(spark, (1, "a", 1), (2, "b", 2)), 1
        ) == WriteResult(2, ("1", "2"))
    assert values(batched_table.read()) == [(1, "a", 1), (1, "a", 1), (2, "b", 2)]
    assert batched_table.partitions() == ["1", "2"]


def test_merge_replaces_whole_rows_and_preserves_other_partitions(
    spark, tmp_path, keyed
):
    keyed.merge(
        make_stock_df(spark, (1, "a", 1), (1, None, 2), (1, "kept", 3), (2, "a", 4))
    )
    files_before = list_parquet_files(tmp_path / "table" / "shelf=2")
    keyed.merge(make_stock_df(spark, (1, "a", None), (1, None, 5)))
    assert values(keyed.files.read(), *SCHEMA.names) == [
        (1, None, 5),
        (1, "a", None),
        (1, "kept", 3),
        (2, "a", 4),
    ]
    assert list_parquet_files(tmp_path / "table" / "shelf=2") == files_before


def test_merge_across_many_partitions_writes_one_file_per_partition(
    spark, tmp_path, keyed
):
    input_df = spark.range(4000).selectExpr(
        "id % 40 AS shelf", "string(id) AS name", "id AS amount"
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            keyed.merge(
                input_df.withColumn("version", lit(1)), last_by=["version"]
            ).rows
            == 4000
        )
    assert len(list_parquet_files(tmp_path / "table")) == 40


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.merge(make_stock_df(spark, (1, "a", 1)))
    failing_df = spark.range(4).selectExpr(
        "1L AS shelf", "string(id) AS name", "if(id < 3, id, raise_error('')) amount"
    )
    with pytest.raises(PySparkException):
        keyed.merge(failing_df)
    assert values(keyed.read()) == [(1, "a", 1)]


def test_compaction_preserves_latest_rows_and_uncommitted_batch(spark, keyed):
    for batch_id in (0, 1, 2, 2):
        keyed.upsert(
            make_stock_df(spark, (1, "a", batch_id), (1, f"from {batch_id}", 0)),
            batch_id,
        )
    expected = [(1, "a", 2), (1, "from 0", 0), (1, "from 1", 0), (1, "from 2", 0)]
    keyed.compact(before_batch=2)
    assert values(keyed.read()) == expected
    assert values(keyed.read_partitions(["1"], before_batch=2)) == [
        (1, "a", 1),
        (1, "from 0", 0),
        (1, "from 1", 0),
    ]
    keyed.compact()
    assert values(keyed.files.read(), *SCHEMA.names) == expected


def test_read_combines_compacted_and_upserted_partitions(spark, keyed):
    keyed.merge(make_stock_df(spark, (1, "a", 1), (2, "a", 1), (2, "b", 1)))
    keyed.upsert(make_stock_df(spark, (2, "a", 2), (3, "a", 2)), 0)
    assert values(keyed.read()) == [(1, "a", 1), (2, "a", 2), (2, "b", 1), (3, "a", 2)]


def test_day_positions_are_consecutive_across_files(spark, data_dir, tmp_path):
    record_table = raw.record_table(spark, tmp_path)
    with session_options(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "17"},
    ):
        raw.write_clustered(record_table, read_table(spark, data_dir, "raw_logs"))
    day = record_table.partitions()[1]
    assert len(list_parquet_files(tmp_path / f"day_bucket={day}")) > 2
    rows = values(
        raw.read_with_day_position(record_table, [day]),
        "day_position",
        "timestamp",
        "ip",
    )
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (at("00:00") - row[1], row[2].encode()))


def test_bulk_load_drops_incomplete_keys_and_is_idempotent(spark, tmp_path):
    requests = [
        request(url="/lost", record_id=9),
        request(url="/kept", received_at=at("00:01"), record_id=1),
    ]
    input_df = records(
        spark, [*requests, request("00:00:01"), request(ip=None), request(None)]
    )
    for _ in range(2):
        bulk_loads.merge_records(input_df, tmp_path)
    (file,) = list_parquet_files(tmp_path / "day_bucket=2024-01-01")
    assert pq.ParquetFile(file).read()["url"].to_pylist() == ["/a", "/kept"]


def test_running_aggregates_of_one_partition_are_written_by_multiple_tasks(
    spark, tmp_path
):
    def sum_amounts(df):
        return df.groupBy("shelf", "name").agg(F.sum("amount").alias("amount"))

    batch_df = make_stock_df(spark, *((1, str(i), 1) for i in range(100)))
    aggregate_table = RunningAggregateTable(
        spark, tmp_path, SCHEMA, {"aisle": col("shelf")}
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for batch_id in range(2):
            updated_df = aggregate_table.fold(batch_df, batch_id, sum_amounts).after
    assert (
        values(updated_df, "amount") == [2] * 100 and len(updated_df.inputFiles()) > 1
    )


def test_merge_documents_is_idempotent(spark, tmp_path):
    requests_df = records(spark, [request(url=None), request(method=None)])
    for _ in range(2):
        bulk_loads.merge_documents(requests_df, tmp_path)
    documents_df = document_store(spark, tmp_path).files.read()
    assert values(documents_df, "path", "method") == [
        (None, None),
        (None, "GET"),
        ("a", None),
        ("a", "GET"),
    ]


def test_backfill_separates_valid_and_rejected_lines_and_is_idempotent(spark, tmp_path):
    (tmp_path / "logs" / "old").mkdir(parents=True)
    # Synthetic log files with intentionally malformed lines.
    bad_time_line = log_line().replace("01/Jan", "32/Jan")
    (tmp_path / "logs" / "a.log").write_bytes(
        f"{log_line(user_agent='a' + chr(13) + 'b')}\r\n \njunk\n".encode()
    )
    (tmp_path / "logs" / "old" / "b.log.gz").write_bytes(
        gzip.compress(f"{log_line('00:07')}\n{bad_time_line}".encode())
    )
    job = Backfill(spark, tmp_path / "out")
    for _ in range(2):
        job.run(str(tmp_path / "logs"))
    assert values(job.records(), "user_agent") == ["a\rb", "curl/8.5"]
    assert values(job.rejects(), "reason", "line") == [
        ("bad_time", bad_time_line),
        ("no_match", "junk"),
    ]
    assert [
        output_table.read().count()
        for output_table in (job.windows, *job.families.values())
    ] == [2] * 7


def test_days_can_be_rebuilt_in_any_order(spark, tmp_path):
    starts = [
        "2023-11-01 10:00",
        "2023-12-24 10:00",
        "00:00",
        "00:05",
        "2024-01-02 00:00",
    ]
    requests = [
        request(start) for count, start in enumerate(starts, 1) for _ in range(count)
    ]
    records_df = with_day_bucket(records(spark, requests))
    new_year = date(2024, 1, 1)
    next_day = date(2024, 1, 2)
    for date_range in [
        (next_day, next_day),
        (new_year, new_year),
        (date(2023, 1, 1), date(2023, 12, 31)),
        (new_year,) * 2,
    ]:
        rebuild.rebuild_days(records_df, tmp_path, *date_range)
    expected_df = trends.with_trends(metrics.traffic(records_df))
    assert values(rebuild.traffic_trends_table(spark, tmp_path).read()) == values(
        expected_df
    )


def test_daily_loads_update_earlier_windows_and_are_idempotent(spark, tmp_path):
    loads = {
        date(2024, 1, 1): [request(ip="a"), request(ip="b"), request("09:00")],
        date(2024, 1, 2): [request(ip="b"), request(ip="c"), request(ip=None)],
    }
    traffic, (first_day, second_day) = DailyTraffic(spark, tmp_path), loads
    for day in (first_day, second_day, first_day):
        traffic.load(records(spark, loads[day]), day)
    assert values(
        traffic.read(),
        "window_start",
        "request_count",
        "unique_visitors",
        "load_count",
        "last_load",
    ) == [
        (at("00:00"), 5, 3, 2, second_day),
        (at("09:00"), 1, 1, 1, first_day),
    ]


@contextmanager
def crash_in_the_swap(monkeypatch, stored, partition):
    """Simulate a crash during Spark's commit, after a partition's files are deleted but before they are replaced."""
    original_write = ParquetTable._write

    def failing_write(target, *args, **kwargs):
        if target.folder.path != stored.folder.path:
            return original_write(target, *args, **kwargs)
        for file in list_parquet_files(Path(stored.folder.path) / partition):
            file.unlink()
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ParquetTable, "_write", failing_write)
        yield


@pytest.mark.parametrize("rewrite", ["merge", "compact"])
def test_interrupted_rewrite_loses_no_keys_and_completes_on_restart(
    spark, tmp_path, monkeypatch, keyed, rewrite
):
    keyed.merge(
        make_stock_df(spark, (1, "a", 1), (1, "only here", 1), (2, "a", 1), (3, "a", 1))
    )
    updates_df = make_stock_df(spark, (1, "a", 2), (2, "a", 2))
    keyed.upsert(updates_df, 0)
    with crash_in_the_swap(monkeypatch, keyed.files, "shelf=1"):
        keyed.merge(updates_df) if rewrite == "merge" else keyed.compact()
    expected = [(1, "a", 2), (1, "only here", 1), (2, "a", 2), (3, "a", 1)]
    assert values(keyed.read()) == expected
    keyed.compact()
    assert (
        values(spark.read.parquet(str(tmp_path / "table")), *SCHEMA.names) == expected
    )
    keyed.upsert(make_stock_df(spark, (1, "a", 3)), 1)
    assert values(keyed.read()) == [(1, "a", 3), *expected[1:]]


def test_append_only_table_deduplicates_replayed_batch_after_compaction(
    spark, tmp_path
):
    def open_table():
        return AppendOnlyTable(
            spark, tmp_path / "table", SCHEMA, {"shelf": col("shelf")}, ["name"]
        )

    append_table = open_table()
    for batch_id in range(3):
        append_table.add(make_stock_df(spark, (1, f"from {batch_id}", 0)), batch_id)
    append_table.compact()
    assert (
        open_table()
        .add(make_stock_df(spark, (1, "from 2", 0), (1, "missed", 0)), 2)
        .rows
        == 1
    )
    assert len(list_parquet_files(tmp_path)) == 2
    assert values(append_table.read(), "name") == [
        "from 0",
        "from 1",
        "from 2",
        "missed",
    ]


def test_backfill_of_corrected_files_replaces_previous_output(spark, tmp_path):
    def make_log_files(name, *lines):
        return restore_log_files(make_lines_df(spark, lines), str(tmp_path / name))

    # Synthetic lines; the second is intentionally malformed.
    job = Backfill(spark, tmp_path / "out")
    malformed_line = log_line().replace("01/Jan", "32/Jan")
    job.load(
        make_log_files(
            "first", log_line("2023-12-30 10:00"), malformed_line, log_line()
        )
    )
    assert values(job.rejects(), "file_name", "line") == [("a.log", malformed_line)]
    job.load(make_log_files("corrected", *[log_line()] * 3))
    assert values(job.rejects()) == [] and job.records().count() == 3
    assert values(job.windows.read(), "window_start", "avg_requests_ma3") == [
        (at("00:00"), 3)
    ]
    assert all(
        values(family.read(), "window_start") == [at("00:00")]
        for family in job.families.values()
    )


def test_rebuild_clears_days_in_range_without_source_records(spark, tmp_path):
    records_df = with_day_bucket(
        records(spark, [request(f"2024-01-0{day} 00:00") for day in (1, 2, 3)])
    )
    rebuild.rebuild_days(records_df, tmp_path, date(2024, 1, 1), date(2024, 1, 3))
    rebuild.rebuild_days(
        records_df.filter("day_bucket = '2024-01-01'"),
        tmp_path,
        date(2024, 1, 1),
        date(2024, 1, 2),
    )
    remaining_df = rebuild.traffic_trends_table(spark, tmp_path).read()
    assert values(remaining_df, "window_start") == [at("00:00"), at("2024-01-03 00:00")]


def test_recovery_moves_recoverable_lines_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    # Synthetic lines; the strict parser rejects all but the first.
    named_user_line = log_line().replace("- -", "- kim")
    valid_line = log_line()
    lines = [
        valid_line,
        named_user_line,
        named_user_line,
        valid_line.replace("GET /a HTTP/1.1", "-"),
        valid_line.partition(' "-"')[0] + "\t",
    ]
    lines += [
        named_user_line.replace("01/Jan", "32/Jan"),
        valid_line.partition(' "curl')[0],
        "junk",
    ]
    locations = str(tmp_path / "quarantine"), str(tmp_path / "records")
    quarantine_table = raw.quarantine(spark, locations[0])
    record_table = raw.line_records(spark, locations[1])
    recovery.load_lines(make_lines_df(spark, [*lines, " "]), *locations)
    with crash_in_the_swap(monkeypatch, quarantine_table, "reason=no_match"):
        recovery.recover_lines(spark, *locations)
    assert recovery.recover_lines(spark, *locations).rows == 0
    assert values(
        record_table.read(), "line_id", "is_recovered", "method", "user_agent"
    ) == [
        (0, False, "GET", "curl/8.5"),
        (1, True, "GET", "curl/8.5"),
        (2, True, "GET", "curl/8.5"),
        (3, True, "NULL", "curl/8.5"),
        (4, True, "GET", None),
    ]
    assert values(quarantine_table.read(), "line_id", "line", "reason") == [
        (n, lines[n], "no_match") for n in (5, 6, 7)
    ]
