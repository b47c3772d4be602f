"""Incrementally maintain the wide report over whole windows, with no cutoff for late records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.operators import metrics, report, tallies
from hitloom.session import persisted
from hitloom.settings import DEFAULTS, Settings
from hitloom.sources.topics import stream_records
from hitloom.stores.metrics import window_period_partitioning
from hitloom.stores.search import DEFAULT_INDEX_OPTIONS, IndexOptions, open_index
from hitloom.stores.tables import (
    RunningAggregateTable,
    ParquetTable,
    WriteResult,
    with_adjacent_partitions,
)
from hitloom.streaming.runtime import DEFAULT_STREAM_CONFIG, Pace, start_foreach_batch


class LiveReport:
    """Store for the 32-column report, with moving averages and flags computed across windows.

    A new record changes every report row in its window, as well as the trends of subsequent
    windows. The store therefore uses three tables, and a micro-batch only touches the affected partitions:

    * ``tallies``: running aggregates per window, into which each batch merges its partial aggregates.
    * ``parts``: finalized totals and breakdowns per window. Unchanged windows that follow a changed one
      reuse these, and only their trends are recomputed.
    * ``report``: the cross product of the parts, overwritten per window. Each key is stored once,
      bundled with the rows that differ from it only in the path columns.

    Args:
        period: The partition interval of the ``tallies`` and ``parts`` tables. Defaults to one window;
            use a multiple of it when batches span many windows.
        index: Optional location of a search index to keep in sync with the report.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        settings: Settings = DEFAULTS,
        period: timedelta | None = None,
        index: str | None = None,
        index_options: IndexOptions = DEFAULT_INDEX_OPTIONS,
    ) -> None:
        self._settings = settings
        period_partitioning = window_period_partitioning(settings, period)
        window_partitioning = window_period_partitioning(settings)
        self._tallies = RunningAggregateTable(
            spark,
            f"{store}/tallies",
            schemas.PARTIAL_AGGREGATE,
            period_partitioning,
            sort_by=["facet"],
        )
        self._parts = ParquetTable(
            spark,
            f"{store}/parts",
            schemas.STACKED_PARTS,
            period_partitioning,
            sort_by=["part"],
        )
        self._report = ParquetTable(
            spark,
            f"{store}/report",
            schemas.TRENDED_REPORT,
            window_partitioning,
            bundled=report.PATH_COLUMNS,
        )
        self.index = index and open_index(
            spark, index, window_partitioning, index_options
        )
        self._document_id = index_options.document_id

    def add(self, records: DataFrame, batch_id: int) -> WriteResult:
        """Merge a micro-batch of records into the report. All writes are idempotent."""
        with persisted(
            tallies.compute_partial_aggregates(
                metrics.classify(records, self._settings)
            )
        ) as partial_aggs:
            changed_windows = self._report.partitions_of(partial_aggs)
            if not changed_windows:
                return WriteResult(0)
            merge_result = self._tallies.fold_into(
                self._parts.partitions_of(partial_aggs),
                partial_aggs,
                batch_id,
                tallies.combine,
            )
        self._parts.replace_partitions(
            report.stack_parts(
                tallies.report_parts_from_aggregates(merge_result.after, self._settings)
            ),
            regroup=True,
        )
        write_result = self._report_again(changed_windows, merge_result.partitions)
        if self.index:
            self.index.update(
                self._index_rows(write_result.partitions),
                tallies.window_totals(merge_result.before),
            )
        return write_result

    def read(self) -> DataFrame:
        """Return the report over all records processed so far."""
        return self._report.read()

    def _index_rows(self, windows: tuple[str, ...]) -> DataFrame:
        """Read the report rows to index for the given windows.

        Unless the document id includes the path, all rows in a bundle share an id and only the first is indexed.
        """
        return (
            self._report.read(windows)
            if "path" in self._document_id
            else self._report.read_leading(windows)
        )

    def _report_again(self, windows: list[str], periods: list[str]) -> WriteResult:
        """Recompute the report for ``windows``, which lie in ``periods``, and for windows whose averages depend on them."""
        # Every stored period has at least one window, so this many adjacent periods cover a frame regardless of gaps.
        num_adjacent = self._settings.frame - 1
        periods_to_read = with_adjacent_partitions(
            periods, self._parts.partitions(), before=num_adjacent, after=num_adjacent
        )
        with persisted(self._parts.read(periods_to_read)) as parts:
            stale_windows = with_adjacent_partitions(
                windows, sorted(self._report.partitions_of(parts)), after=num_adjacent
            )
            is_stale = col("window_start").cast("string").isin(stale_windows)
            stale_parts, context_parts = (
                report.unstack_parts(parts.filter(condition), self._settings)
                for condition in (is_stale, ~is_stale)
            )
            report_df = report.with_window_trends(
                stale_parts,
                context_parts.totals,
                self._report.partition_by,
                in_bundles=True,
            )
            return self._report.replace_partitions(report_df)


def start_live_report(
    spark: SparkSession,
    topic: str,
    store: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a query that updates the :class:`LiveReport` at ``store`` from the topic."""
    records = stream_records(spark, topic, pace.max_rows)
    live_report = LiveReport(spark, store, settings, pace.period)
    return start_foreach_batch(
        "live report", records, live_report.add, checkpoint, pace, own_store=store
    )
