"""Incrementally update windowed traffic metrics with one load per arrival date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from hitloom import schemas
from hitloom.functions import measures
from hitloom.functions.columns import alias_columns
from hitloom.functions.times import DAY
from hitloom.operators.windows import with_window, with_window_end
from hitloom.settings import DEFAULTS, Settings
from hitloom.stores.metrics import window_day_partitioning, window_store
from hitloom.stores.tables import ParquetTable, WriteResult

# Broadcast up to this many affected windows to avoid a shuffle on the window key.
_MAX_BROADCAST_WINDOWS = 1_000_000

_VISITS_SCHEMA = schemas.struct(schemas.VISITOR_SUMS, load_day=schemas.DATE)
LOADED_TRAFFIC_SCHEMA = schemas.struct(
    schemas.TRAFFIC, load_count=schemas.LONG, last_load=schemas.DATE
)


class DailyTraffic:
    """Windowed traffic metrics that account for late-arriving records, with exact visitor counts across loads.

    Distinct counts aren't additive, so each load's partial aggregates per window and IP are also saved
    under ``store``. A load overwrites its own partial aggregates and recomputes the affected windows.
    """

    def __init__(
        self, spark: SparkSession, store: str, settings: Settings = DEFAULTS
    ) -> None:
        self._window = settings.window
        partition_by = {**window_day_partitioning(), "load_day": col("load_day")}
        self._visits = ParquetTable(
            spark, f"{store}/visits", _VISITS_SCHEMA, partition_by
        )
        self._windows = window_store(spark, f"{store}/windows", LOADED_TRAFFIC_SCHEMA)

    def load(self, records_df: DataFrame, load_day: date) -> WriteResult:
        """Load the records received on ``load_day``. Loads are idempotent and can run in any order."""
        visits_df = (
            with_window(records_df, self._window)
            .groupBy("window_start", "ip")
            .agg(*alias_columns(**measures.PARTIAL_AGGS))
        )
        affected_days = self._visits.replace_partitions(
            visits_df.withColumn("load_day", lit(load_day))
        ).partitions
        if not affected_days:
            return WriteResult(0)
        traffic_aggs = alias_columns(
            **measures.MERGE_AGGS,
            unique_visitors=measures.UNIQUE_VISITORS,
            load_count="count(DISTINCT load_day)",
            last_load="max(load_day)",
        )
        stored_visits_df = self._visits.read(affected_days)
        affected_windows_df = (
            stored_visits_df.filter(col("load_day") == load_day)
            .select("window_start")
            .distinct()
        )
        if len(affected_days) * (DAY // self._window) <= _MAX_BROADCAST_WINDOWS:
            affected_windows_df = broadcast(affected_windows_df)
        traffic_df = (
            stored_visits_df.join(affected_windows_df, "window_start", "left_semi")
            .groupBy("window_start")
            .agg(*traffic_aggs)
        )
        return self._windows.merge(
            with_window_end(traffic_df, self._window), partitions=affected_days
        )

    def read(self) -> DataFrame:
        """Return one row per window, including the number of contributing loads and the latest load date."""
        return self._windows.read()
