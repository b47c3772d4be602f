"""Tests for the data and options passed to external connectors. Uses fake hosts and no broker, database or index."""

from collections import namedtuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from hitloom import schemas
from hitloom.sources.topics import open_topic
from hitloom.stores import connectors, search
from hitloom.stores.search import IndexOptions, SearchIndex
from hitloom.streaming import batch_reports, raw_writers, shipper
from hitloom.streaming.runtime import Pace
from tests.builders import (
    at,
    add_stream_file,
    make_lines_df,
    log_line,
    message,
    table,
    values,
)

ONCE = Pace(interval=None)

Handover = namedtuple("Handover", "connector options rows")


@pytest.fixture
def handover(spark, tmp_path, monkeypatch):
    """Redirect connector writes to Parquet and return a getter for the captured format, options and rows."""
    captured = {"options": {}}
    original_format = DataFrameWriter.format

    def fake_format(writer, connector):
        captured["connector"] = connector
        return original_format(writer, "parquet")

    def fake_options(writer, **options):
        captured["options"] |= options
        return writer.option("path", str(tmp_path / "sent"))

    monkeypatch.setattr(DataFrameWriter, "format", fake_format)
    monkeypatch.setattr(DataFrameWriter, "options", fake_options)
    return lambda: Handover(**captured, rows=spark.read.parquet(str(tmp_path / "sent")))


@pytest.fixture
def topic(tmp_path):
    add_stream_file(
        tmp_path / "topic",
        schemas.MESSAGE,
        [message(0, log_line(url="/a")), message(1, log_line(url="/b"))],
    )
    return str(tmp_path / "topic")


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss(
    spark, monkeypatch
):
    options = {}
    kafka_df = spark.sql(
        "SELECT X'6B' key, X'76' value, 'logs' topic, 2 partition, 7L offset, timestamp'2024-01-01 10:00:00Z' timestamp"
    )
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **kwargs: options.update(kwargs) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: kafka_df)
    topic_uri = "kafka://a.example:9092,b.example:9092/logs?kafka.security.protocol=SSL"
    messages_df = open_topic(spark, topic_uri).stream(max_rows=500)
    assert messages_df.schema.simpleString() == schemas.MESSAGE.simpleString()
    assert values(messages_df) == [(7, 2, "logs", b"k", b"v", at("10:00"))]
    assert options == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": 500,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }


def test_lines_are_published_to_kafka_as_key_and_value(spark, handover):
    open_topic(spark, "kafka://a.example:9092/logs").publish(
        shipper.lines_to_messages(make_lines_df(spark, [" é ", ""])), 0
    )
    connector, options, written_df = handover()
    assert (connector, options) == (
        "kafka",
        {"kafka.bootstrap.servers": "a.example:9092", "topic": "logs"},
    )
    assert values(written_df, "key", "value") == [(b"log", "é".encode())]


def test_cassandra_upsert_writes_latest_record_per_key(
    spark, tmp_path, topic, handover
):
    table_uri = "cassandra://db.example/web/requests"
    raw_writers.start_raw_upsert(
        spark, topic, table_uri, tmp_path / "checkpoint", ONCE
    ).awaitTermination()
    connector, options, written_df = handover()
    assert (connector, options["keyspace"], options["table"]) == (
        "org.apache.spark.sql.cassandra",
        "web",
        "requests",
    )
    assert written_df.columns == schemas.STORED_RECORD.names
    assert values(
        written_df.selectExpr("url", "unix_seconds(timestamp) AS second")
    ) == [("/b", 1_704_067_200)]


def test_search_feed_writes_each_report_row_with_unique_id(
    spark, tmp_path, topic, handover
):
    index_uri = "elasticsearch://search.example/logs"
    batch_reports.start_search_feed(
        spark, topic, index_uri, tmp_path / "checkpoint", ONCE
    ).awaitTermination()
    _, options, written_df = handover()
    assert (options["es.nodes"], options["es.resource"]) == ("search.example", "logs")
    expected_schema = schemas.DOCUMENT.simpleString().replace(
        "timestamp_ntz", "timestamp"
    )
    assert (
        written_df.drop(options["es.mapping.exclude"]).schema.simpleString()
        == expected_schema
    )
    assert len(set(values(written_df, options["es.mapping.id"]))) == 2


@pytest.mark.parametrize(
    ("document_id", "count"), [(("timestamp",), 1), (("timestamp", "path"), 2)]
)
def test_search_index_deletes_stale_ids_of_updated_windows(
    spark, monkeypatch, document_id, count
):
    def make_report_df(latest_time):
        times = {at("00:00"): at(latest_time), at("00:05"): at("00:06")}
        rows = [
            {"window_start": start, "timestamp": times[start], "path": path}
            for start in times
            for path in "ab"
        ]
        return table(spark, schemas.TRENDED_REPORT, rows)

    def fake_send(df, _, options):
        calls.append((set(values(df, "document_id")), options))

    calls = []
    monkeypatch.setattr(search, "send", fake_send)
    index = SearchIndex(
        "elasticsearch://search.example/logs?es.net.ssl=true", IndexOptions(document_id)
    )
    index.write(make_report_df("00:01"))
    index.update(make_report_df("00:02"), make_report_df("00:01"))
    (old_ids, write_options), (new_ids, _), (deleted_ids, delete_options) = calls
    assert deleted_ids == old_ids - new_ids and len(deleted_ids) == count
    expected_options = {
        "es.batch.write.refresh": "wait_for",
        "es.batch.size.entries": 1000,
        "es.net.ssl": "true",
    }
    assert write_options.items() >= expected_options.items()
    assert delete_options == write_options | {"es.write.operation": "delete"}


def test_index_mapping_and_table_ddl_cover_all_columns():
    fields = search.index_mapping()["mappings"]["properties"]
    assert list(fields) == schemas.DOCUMENT.names
    assert [
        fields[name]["type"] for name in ("path_hits", "total_bytes", "avg_bytes")
    ] == ["integer", "long", "float"]
    ddl = connectors.CassandraTable("cassandra://db.example/web/requests").definition()
    assert (
        "web.requests (ip text, timestamp timestamp," in ddl and "bytes bigint," in ddl
    )
