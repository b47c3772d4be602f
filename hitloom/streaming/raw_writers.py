"""Streaming writers for individual requests: the raw store, the archive and the deduplicated feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions.times import HOUR, period_start
from hitloom.operators.ordering import latest_per_key
from hitloom.operators.raw_keys import RAW_KEY
from hitloom.sources.topics import stream_records
from hitloom.stores import raw
from hitloom.stores.connectors import CassandraTable
from hitloom.stores.tables import ParquetTable, WriteResult, period_partitioning
from hitloom.streaming.runtime import (
    DEFAULT_STREAM_CONFIG,
    BatchWriter,
    Pace,
    start_foreach_batch,
    upsert_batch,
)

# Compacting the raw store rewrites entire daily partitions, so it runs about once a day.
RAW_STORE_STREAM_CONFIG = Pace(interval=timedelta(seconds=30), compact_every=2880)


def start_raw_upsert(
    spark: SparkSession,
    topic: str,
    store: str,
    checkpoint: str,
    pace: Pace = RAW_STORE_STREAM_CONFIG,
) -> StreamingQuery:
    """Upsert the topic's records into the raw store, keeping the latest record per key by arrival order.

    ``store`` is a directory, which may already contain data, or a ``cassandra://`` location.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> WriteResult:
        if str(store).startswith(CassandraTable.SCHEME):
            return CassandraTable(store).write(
                latest_per_key(batch_df, RAW_KEY, raw.MESSAGE_ARRIVAL.names)
            )
        # The store deduplicates using the rows' arrival columns, so no shuffle is needed here.
        return upsert_batch(raw.raw_store(spark, store), batch_df, batch_id, pace)

    return start_foreach_batch(
        "raw store",
        stream_records(spark, topic, pace.max_rows),
        write_batch,
        checkpoint,
        pace,
    )


def make_archive_writer(spark: SparkSession, store: str, pace: Pace) -> BatchWriter:
    """Return a batch writer that appends to the archive and periodically compacts it."""
    archive = raw.archive(spark, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> WriteResult:
        write_result = archive.add(batch_df, batch_id)
        if pace.compacts_after(batch_id):
            archive.compact()
        return write_result

    return write_batch


def start_raw_archive(
    spark: SparkSession,
    topic: str,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> StreamingQuery:
    """Append every record in the topic to an archive partitioned by event date, without deduplication."""
    records = stream_records(spark, topic, pace.max_rows)
    return start_foreach_batch(
        "archive",
        records,
        make_archive_writer(spark, store, pace),
        checkpoint,
        pace,
        own_store=store,
    )


def distinct_feed(
    spark: SparkSession, store: str, period: timedelta = HOUR
) -> ParquetTable:
    """Open the output table of :func:`start_drop_replays`: received records, partitioned by arrival period."""
    return ParquetTable(
        spark,
        store,
        schemas.RECEIVED_RECORD,
        period_partitioning("received_at", period),
        sort_by=["record_id"],
    )


def start_drop_replays(
    records: DataFrame, store: str, checkpoint: str, pace: Pace = DEFAULT_STREAM_CONFIG
) -> StreamingQuery:
    """Deduplicate a stream of received records by ``record_id``, keeping the first occurrence.

    Each batch is anti-joined against the output table, so there is no unbounded streaming state
    and no watermark beyond which duplicates are missed. Duplicates share an arrival time, so a
    batch only checks its own arrival partitions and id range. Computing those bounds takes an
    extra pass over the batch, which is skipped if the output table does not exist yet.
    """
    period = pace.period or HOUR
    output_table = distinct_feed(records.sparkSession, store, period)

    def write_batch(batch_df: DataFrame, batch_id: int) -> WriteResult:
        deduplicated_df = latest_per_key(batch_df, ["record_id"], ["received_at"])
        if not output_table.folder.exists():
            return output_table.append(deduplicated_df)
        by_arrival_period = batch_df.groupBy(
            period_start("received_at", period).alias("arrival")
        )
        id_ranges = by_arrival_period.agg(
            F.min("record_id"), F.max("record_id")
        ).collect()
        if not id_ranges:
            return WriteResult(0)
        periods, min_ids, max_ids = zip(*id_ranges)
        existing_df = output_table.read(map(str, periods)).filter(
            col("record_id").between(min(min_ids), max(max_ids))
        )
        return output_table.append(
            deduplicated_df.join(
                existing_df.select("record_id"), "record_id", "left_anti"
            )
        )

    return start_foreach_batch("distinct feed", records, write_batch, checkpoint, pace)
