"""Shared runtime for streaming jobs: micro-batch configuration, startup, logging and error handling.

Errors always propagate. A failed write fails its batch and the query, the batch stays uncommitted
in the checkpoint, and a restart retries it. Every write is therefore idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitloom.functions.times import format_duration
from hitloom.session import session_options
from hitloom.stores.tables import KeyedTable, WriteResult
from hitloom.workspace import Folder

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], WriteResult]

# Keep state off-heap and use changelog checkpointing, unless the session overrides these options.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size, partitioning and compaction settings for a streaming job.

    Attributes:
        interval: Trigger interval. With ``None`` the job processes all available data and then stops.
        max_rows: Maximum messages or records per batch, or ``None`` for no limit. File sources read
            whole files, so the limit only holds for files of at most 2,500 rows, as written by the shipper.
        state_partitions: Number of state store partitions; defaults to the session's shuffle
            partitions. The value is fixed in the checkpoint on the first run.
        compact_every: Number of batches between compactions, for stores that add a file per batch.
        period: Time span of one partition, for jobs that read or overwrite whole partitions in
            every batch; ``None`` uses the job's default. A longer period gives fewer, larger files
            when batches span hours or traffic is light. It is fixed in the store on the first write.
    """

    interval: timedelta | None = timedelta(seconds=10)
    max_rows: int | None = 10_000
    state_partitions: int | None = None
    compact_every: int = 360
    period: timedelta | None = None

    def compacts_after(self, batch_id: int) -> bool:
        """Return whether compaction is due after this micro-batch is written."""
        return batch_id > 0 and batch_id % self.compact_every == 0

    def trigger(self) -> dict[str, bool | str]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": format_duration(self.interval)}
        )


DEFAULT_STREAM_CONFIG = Pace()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Start a query that checkpoints to ``checkpoint``, resuming from any progress saved there."""
    options = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if pace.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    # A query copies the session's options when it starts.
    with session_options(spark, options):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**pace.trigger())
            .start()
        )


def validate_store_checkpoint(spark: SparkSession, store: str, checkpoint: str) -> None:
    """Reject a new checkpoint for a non-empty store that relies on batch ids, since they would restart from 0."""
    if (
        not Folder(spark, f"{checkpoint}/offsets").names()
        and Folder(spark, store).names()
    ):
        raise ValueError(
            f"{store} was not written from {checkpoint}: use its own checkpoint or a new store"
        )


def start_foreach_batch(
    job_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    pace: Pace,
    *,
    output_mode: str = "append",
    own_store: str | None = None,
    unit: str = "batch",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch and logs its id, row count and outcome.

    ``own_store`` is a store to check with :func:`validate_store_checkpoint`. ``unit`` labels micro-batches in the log.
    """
    spark = stream_df.sparkSession
    if own_store:
        validate_store_checkpoint(spark, own_store, checkpoint)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_result = write_batch(batch_df, batch_id)
        except Exception:
            log.error("%s: %s %d failed", job_name, unit, batch_id)
            raise
        log.info("%s: %s %d succeeded, %s", job_name, unit, batch_id, write_result)

    writer = (
        stream_df.writeStream.queryName(f"{job_name} at {checkpoint}")
        .outputMode(output_mode)
        .foreachBatch(run_batch)
    )
    return start(spark, writer, checkpoint, pace)


def upsert_batch(
    table: KeyedTable, batch_df: DataFrame, batch_id: int, pace: Pace
) -> WriteResult:
    """Upsert a micro-batch and periodically compact the output of earlier batches."""
    write_result = table.upsert(batch_df, batch_id)
    if pace.compacts_after(batch_id):
        table.compact_upserts(before_batch=batch_id)
    return write_result


def start_upserts(
    job_name: str,
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a query that keeps ``table`` in sync with a streaming aggregation by upserting its updated rows."""
    return start_foreach_batch(
        job_name,
        aggregate_df,
        lambda batch_df, batch_id: upsert_batch(table, batch_df, batch_id, pace),
        checkpoint,
        pace,
        output_mode="update",
        own_store=table.files.folder.path,
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising its error if it failed. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
