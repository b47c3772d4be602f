"""Tests for the CLI, run in the shared test SparkSession."""

import json

import pytest

from hitloom import schemas
from hitloom.cli import main
from hitloom.jobs.daily_load import DailyTraffic
from hitloom.plans.catalog import QUERIES
from hitloom.streaming.catalog import STREAM_JOBS
from tests.builders import at, log_line, request, values, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout. ``@name`` expands to ``tmp_path/name``."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: values(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    lines = [
        log_line("00:01", url="/first"),
        log_line("00:07").replace("+0000", "+0100"),
        "junk",
    ]
    (tmp_path / "logs" / "access.log").write_text("\n".join(lines))


@pytest.mark.usefixtures("logs")
def test_log_files_are_ingested_into_stores_via_topic(run, stored):
    run("ship @logs @topic @shipped --once")
    assert "/first" in run("watch @topic @watched --once")
    run(
        "stream traffic @topic @traffic @streamed --once --window 10m --state-partitions 2"
    )
    run("read traffic @traffic --output @export")
    assert stored("export", "window_end", "request_count") == [(at("00:10"), 2)]
    run(
        "run @topic @all @consumed --once --max-rows 0 --index @index --document-id window_start,path"
    )
    run("compact @all/archive --archive")
    assert stored("all/archive", "url") == ["/a", "/first"]
    assert stored("all/traffic", "request_count") == [1, 1]
    assert stored("index", "path", "is_traffic_spike") == [
        ("a", False),
        ("first", False),
    ]


@pytest.mark.usefixtures("logs")
def test_backfill_can_apply_utc_offsets(run, stored):
    run("backfill @logs @out --apply-offset")
    assert stored("out/windows", "window_start") == [
        at("2023-12-31 23:05"),
        at("00:00"),
    ]


def test_batch_jobs_process_records_end_to_end(spark, tmp_path, run, stored):
    requests = [
        request(),
        request(record_id=1, url="/b"),
        request("00:01", received_at=at("2024-01-02 00:00")),
    ]
    write_parquet(tmp_path / "records" / "0.parquet", schemas.RECEIVED_RECORD, requests)
    run("merge @records @raw")
    run("compact @raw")
    run("rebuild @raw @rebuilt 2024-01-01 2024-01-31")
    assert stored("rebuilt", "request_count") == [2]
    run("load-day @records @daily 2024-01-02")
    assert values(DailyTraffic(spark, tmp_path / "daily").read(), "request_count") == [
        1
    ]
    run("documents @records @documents")
    assert stored("documents", "path", "path_hits") == [("a", 2), ("b", 1)]
    run("export-json @records @json")
    run("import-json @json @imported")
    assert stored("imported", "url") == ["/a", "/a", "/b"]


def test_query_prints_result_rows(run, awkward_dir):
    assert "Firefox" in run(f"query browser_metrics {awkward_dir}")


def test_metadata_commands_require_no_data(run):
    assert {line.split()[0] for line in run("list").splitlines()} >= {
        *QUERIES,
        *STREAM_JOBS,
    }
    assert "mappings" in json.loads(run("index-mapping"))
    assert run("table-definition cassandra://db.example/web/requests").startswith(
        "CREATE TABLE"
    )


@pytest.mark.parametrize(
    "command",
    ["stream unknown a b c", "watch a b --interval soon", "load-day a b yesterday"],
)
def test_invalid_arguments_are_rejected(run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2
