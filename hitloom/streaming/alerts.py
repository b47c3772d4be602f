"""A table of spike alerts that late-arriving records can update or retract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions import measures
from hitloom.functions.columns import alias_columns
from hitloom.operators import spikes, trends
from hitloom.settings import DEFAULTS, Settings
from hitloom.stores.metrics import window_day_partitioning, window_store, window_table
from hitloom.stores.tables import ParquetTable, WriteResult, with_adjacent_partitions
from hitloom.streaming.aggregates import window_bounds, with_event_window
from hitloom.streaming.runtime import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    start_foreach_batch,
    upsert_batch,
)


def _alert_table(spark: SparkSession, store: str) -> ParquetTable:
    return window_table(spark, f"{store}/alerts", schemas.SPIKE_ALERT)


def standing_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Return the alerts from :func:`start_spike_alerts` that are still active given all records so far."""
    return _alert_table(spark, store).read().filter("is_standing").drop("is_standing")


def start_spike_alerts(
    records: DataFrame,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Check windows for spikes as records arrive, and re-evaluate them when they or their baseline change.

    Servers deliver logs for the same period at different times, so a window can look like a spike until
    the remaining records of neighbouring windows arrive. Its alert is then overwritten as inactive.
    """
    load_table = window_store(records.sparkSession, f"{store}/windows", schemas.LOAD)
    alert_table = _alert_table(records.sparkSession, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> WriteResult:
        changed_days = upsert_batch(load_table, batch_df, batch_id, pace).partitions
        if not changed_days:
            return WriteResult(0)
        # Each stored day has at least one window, so this many days cover a frame regardless of gaps.
        frame_days = settings.frame - 1
        stored_days = load_table.files.partitions()
        stale_days = with_adjacent_partitions(
            changed_days, stored_days, after=frame_days
        )
        windows_df = load_table.read_partitions(
            with_adjacent_partitions(stale_days, stored_days, before=frame_days)
        )
        flagged_df = trends.with_trends(windows_df, settings)
        is_stale = (
            window_day_partitioning()["day_bucket"].cast("string").isin(stale_days)
        )
        return alert_table.replace_partitions(
            spikes.build_alert_states(flagged_df.filter(is_stale), settings)
        )

    load_df = (
        with_event_window(records, settings.window, settings.horizon)
        .groupBy("window")
        .agg(*alias_columns(**measures.LOAD_AGGS))
        .withColumns(window_bounds())
    )
    return start_foreach_batch(
        "spike alerts",
        load_df,
        write_batch,
        checkpoint,
        pace,
        output_mode="update",
        own_store=store,
    )
