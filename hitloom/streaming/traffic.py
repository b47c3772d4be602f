"""Streaming traffic metrics per window, with exact unique visitor counts.

Streaming aggregations don't support exact distinct counts, and collecting a set of IPs per window
would concentrate a busy window in one task and one state value. These jobs instead keep one small
row per window and IP, which distributes the work across all tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    current_timestamp,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions import measures
from hitloom.functions.columns import alias_columns, null_to_zero
from hitloom.operators import tallies
from hitloom.operators.windows import with_window, with_window_end
from hitloom.session import persisted
from hitloom.settings import DEFAULTS, Settings
from hitloom.stores.metrics import (
    window_day_partitioning,
    window_period_partitioning,
    window_store,
)
from hitloom.stores.tables import (
    BatchedTable,
    RunningAggregateTable,
    KeyedTable,
    WriteResult,
)
from hitloom.streaming.aggregates import window_bounds, with_event_window
from hitloom.streaming.runtime import (
    DEFAULT_STREAM_CONFIG,
    BatchWriter,
    Pace,
    start_foreach_batch,
    upsert_batch,
)


def traffic_store(spark: SparkSession, store: str) -> KeyedTable:
    """Open the output table of :func:`start_running_traffic` and :func:`make_traffic_writer`."""
    return window_store(spark, store, schemas.TRAFFIC)


def start_running_traffic(
    records: DataFrame,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Update each window's traffic metrics as records arrive, including out-of-order records.

    The state holds one totals row per window and one row per window and IP. Each batch emits
    its updated rows, and IPs first seen in that batch are added to the stored visitor count.

    ``after_write`` is called with the batch id after the write and before the checkpoint commit,
    for example to notify downstream readers. If it raises, the batch fails and is retried on restart.
    """
    table = traffic_store(records.sparkSession, store)
    updates_df = (
        with_event_window(records, settings.window, settings.horizon)
        # In a streaming query this is the micro-batch timestamp, which is checkpointed and reused on retry.
        .withColumn("batch_time", current_timestamp())
        # A null visitor marks the window's totals row.
        .withColumn("visitor", explode(array_distinct(array(lit(None), "ip"))))
        .groupBy("window", "visitor")
        .agg(
            *alias_columns(
                **measures.PARTIAL_AGGS, is_new="min(batch_time) = max(batch_time)"
            )
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> WriteResult:
        with persisted(_aggregate_changed_windows(batch_df)) as window_totals:
            previous_df = table.read_partitions(
                table.files.partitions_of(window_totals), before_batch=batch_id
            )
            joined_df = window_totals.join(
                previous_df.select("window_start", "unique_visitors"),
                "window_start",
                "left",
            )
            unique_visitors = null_to_zero("unique_visitors") + col("new_visitors")
            write_result = upsert_batch(
                table,
                joined_df.withColumn("unique_visitors", unique_visitors),
                batch_id,
                pace,
            )
        if after_write:
            after_write(batch_id)
        return write_result

    return start_foreach_batch(
        "traffic",
        updates_df,
        write_batch,
        checkpoint,
        pace,
        output_mode="update",
        own_store=store,
    )


def _aggregate_changed_windows(updates_df: DataFrame) -> DataFrame:
    window_total_exprs = {
        name: f"if(visitor IS NULL, {name}, NULL)" for name in measures.PARTIAL_AGGS
    }
    return (
        updates_df.select(
            "window", "visitor", "is_new", *alias_columns(**window_total_exprs)
        )
        .groupBy("window")
        .agg(
            *alias_columns(
                **measures.MERGE_AGGS,
                new_visitors="count_if(is_new AND visitor IS NOT NULL)",
            )
        )
        .withColumns(window_bounds())
    )


def make_traffic_writer(
    spark: SparkSession, store: str, pace: Pace, settings: Settings
) -> BatchWriter:
    """Return a batch writer that updates per-window traffic from unaggregated records, for multi-sink queries.

    Instead of using streaming state, it merges each batch into a table of aggregates per window and IP.
    """
    visitor_table = RunningAggregateTable(
        spark,
        f"{store}/_visitors",
        schemas.VISITOR_SUMS,
        window_period_partitioning(settings, pace.period),
    )
    table = traffic_store(spark, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> WriteResult:
        partial_aggs = (
            with_window(batch_df, settings.window)
            .groupBy("window_start", "ip")
            .agg(*alias_columns(**measures.PARTIAL_AGGS))
        )
        merged_aggs = visitor_table.fold(partial_aggs, batch_id, tallies.combine).after
        window_totals = merged_aggs.groupBy("window_start").agg(
            *alias_columns(**measures.MERGE_AGGS, unique_visitors="count(ip)")
        )
        return upsert_batch(
            table, with_window_end(window_totals, settings.window), batch_id, pace
        )

    return write_batch


def closed_window_table(spark: SparkSession, store: str) -> BatchedTable:
    """Open the output table of :func:`start_closed_windows`."""
    return BatchedTable(spark, store, schemas.TRAFFIC, window_day_partitioning())


def start_closed_windows(
    records: DataFrame,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append each window once, when the watermark (latest event time minus ``settings.lateness``) reaches its end.

    Only open windows are held in state. A record that arrives after its window was emitted is dropped.
    """
    closed_windows = (
        with_event_window(records, settings.window, settings.lateness)
        .groupBy("window", "ip")
        .agg(*alias_columns(**measures.PARTIAL_AGGS))
        .groupBy("window")
        .agg(*alias_columns(**measures.MERGE_AGGS, unique_visitors="count(ip)"))
        .withColumns(window_bounds())
    )
    table = closed_window_table(records.sparkSession, store)
    return start_foreach_batch(
        "closed windows", closed_windows, table.add, checkpoint, pace, own_store=store
    )
