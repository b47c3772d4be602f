"""Streaming jobs that analyse each batch of a topic independently.

Here a batch is a fixed offset range across all topic partitions. Unlike a micro-batch, it
doesn't depend on timing, so results are deterministic. Partitions advance at different
speeds, so a batch's messages may arrive over several micro-batches. Each message is read once and
merged into its batch's running aggregates, from which the results of every updated batch are recomputed.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions.columns import floor_div, null_to_zero
from hitloom.operators import ledger, metrics, parsing, report, tallies
from hitloom.operators.ordering import latest_per_key
from hitloom.operators.windows import with_window
from hitloom.session import persisted
from hitloom.settings import DEFAULTS, Settings
from hitloom.sources.topics import open_topic, stream_records
from hitloom.stores.metrics import window_store, window_table
from hitloom.stores.search import IndexOptions, SearchIndex
from hitloom.stores.tables import (
    AggregateUpdate,
    RunningAggregateTable,
    ParquetTable,
    WriteResult,
)
from hitloom.streaming.runtime import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    start_foreach_batch,
    upsert_batch,
)
from hitloom.workspace import materialize, temporary_folder

log = logging.getLogger(__name__)

_BATCH_KEY = ["batch_id"]


@dataclass(frozen=True)
class BatchingConfig:
    """How a topic is split into batches and how they are partitioned. Cannot change after a store's first write.

    Attributes:
        offsets: The size of each batch's offset range.
        per_folder: The number of consecutive batches that share a partition and are recomputed together.
            Increase it when a micro-batch spans many batches, to avoid writing many small partitions.
    """

    offsets: int = 10_000
    per_folder: int = 1

    def batch_id(self) -> Column:
        """Return an expression that derives a message's batch id from its offset."""
        return floor_div(col("msg_offset"), self.offsets)

    def folders(self) -> dict[str, Column]:
        """Return the partition spec for tables with a ``batch_id`` column."""
        # Joining on a nullable column would add filters that prevent Spark from reusing scans.
        partition_expr = null_to_zero(floor_div(col("batch_id"), self.per_folder))
        return {f"batches_{self.per_folder}x{self.offsets}": partition_expr}

    def partitions_of(self, batch_ids: list[int]) -> list[str]:
        """Return the partitions that contain the given batches."""
        return sorted({str(batch_id // self.per_folder) for batch_id in batch_ids})


DEFAULT_BATCHING = BatchingConfig()


@dataclass(frozen=True)
class _MicroBatchContext:
    """The session, configuration and id needed to process one micro-batch."""

    spark: SparkSession
    store: str
    pace: Pace
    settings: Settings
    batching: BatchingConfig
    micro_batch: int


class BatchAnalysis(ABC):
    """A job that maintains a result for each batch of the topic, and logs each batch's id, row count and status."""

    name: str

    def start(
        self,
        spark: SparkSession,
        topic: str,
        store: str,
        checkpoint: str,
        pace: Pace = DEFAULT_STREAM_CONFIG,
        settings: Settings = DEFAULTS,
        batching: BatchingConfig = DEFAULT_BATCHING,
    ) -> StreamingQuery:
        """Start a query that keeps the results at ``store`` up to date with the topic."""

        def write_batch(messages: DataFrame, micro_batch_id: int) -> WriteResult:
            with persisted(messages):
                return self._take(
                    messages,
                    _MicroBatchContext(
                        spark, store, pace, settings, batching, micro_batch_id
                    ),
                )

        parsed_df = parsing.inspect_messages(
            open_topic(spark, topic).stream(pace.max_rows)
        )
        output_cols = (
            *schemas.CLASSIFIED_REQUEST.names,
            batching.batch_id().alias("batch_id"),
        )
        stream = metrics.with_dimensions(parsed_df, settings).select(*output_cols)
        return start_foreach_batch(
            self.name,
            stream,
            write_batch,
            checkpoint,
            pace,
            own_store=store,
            unit="micro-batch",
        )

    @abstractmethod
    def read(self, spark: SparkSession, store: str) -> DataFrame:
        """Read the current results."""

    @abstractmethod
    def _publish(
        self, update: AggregateUpdate, ctx: _MicroBatchContext
    ) -> dict[int, int]:
        """Write results for the batches whose aggregates changed, and return the row count per batch."""

    def _fold(
        self, messages: DataFrame, partitions: list[str], ctx: _MicroBatchContext
    ) -> AggregateUpdate:
        """Merge messages with dimension columns into their batches' aggregates. Includes rejects, with null timestamps."""
        schema = schemas.struct(schemas.PARTIAL_AGGREGATE, batch_id=schemas.LONG)
        table = RunningAggregateTable(
            ctx.spark,
            f"{ctx.store}/tallies",
            schema,
            ctx.batching.folders(),
            sort_by=["facet"],
        )
        agg_df = tallies.compute_partial_aggregates(
            with_window(messages, ctx.settings.window), _BATCH_KEY
        )
        return table.fold_into(partitions, agg_df, ctx.micro_batch, tallies.combine)

    def _take(self, messages: DataFrame, ctx: _MicroBatchContext) -> WriteResult:
        batch_ids = sorted(
            batch_id for (batch_id,) in messages.select("batch_id").distinct().collect()
        )
        try:
            row_counts = self._publish(
                self._fold(messages, ctx.batching.partitions_of(batch_ids), ctx), ctx
            )
        except Exception:
            for batch_id in batch_ids:
                log.error("%s: batch %d failed", self.name, batch_id)
            raise
        for batch_id in batch_ids:
            log.info(
                "%s: batch %d succeeded, %s",
                self.name,
                batch_id,
                WriteResult(row_counts.get(batch_id, 0)),
            )
        return WriteResult(sum(row_counts.values()))


def _count_rows_per_batch(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("batch_id").count().collect())


def _materialize_report_parts(
    update: AggregateUpdate, settings: Settings, tmp_dir: str
) -> report.ReportParts:
    """Materialize the batches' report parts to avoid recomputing them each time a report reads them."""
    parts = report.stack_parts(
        tallies.report_parts_from_aggregates(update.after, settings, _BATCH_KEY)
    )
    return report.unstack_parts(
        materialize(parts, f"{tmp_dir}/parts"), settings, _BATCH_KEY
    )


class _BatchReports(BatchAnalysis):
    """The wide report for each batch, with row-based moving averages that reset at batch boundaries."""

    name = "batch reports"

    def read(self, spark: SparkSession, store: str) -> DataFrame:
        return self._table(spark, store, DEFAULT_BATCHING).read()

    def _table(
        self, spark: SparkSession, store: str, batching: BatchingConfig
    ) -> ParquetTable:
        return ParquetTable(
            spark, f"{store}/results", schemas.BATCH_REPORT, batching.folders()
        )

    def _publish(
        self, update: AggregateUpdate, ctx: _MicroBatchContext
    ) -> dict[int, int]:
        table = self._table(ctx.spark, ctx.store, ctx.batching)
        with temporary_folder(ctx.spark, "batches") as tmp_dir:
            parts = _materialize_report_parts(update, ctx.settings, tmp_dir)
            table.replace_partitions(report.with_row_trends(parts, table.partition_by))
        return _count_rows_per_batch(table.read(update.partitions))


class _BatchIndex(BatchAnalysis):
    """Emulates a search index whose document id is a window's latest event time within a batch.

    All report rows of a window share that id and only one can be stored, so only the first is built. Each
    batch's rows are kept in ``candidates``, because new messages can change a batch's ids, and the old ids then
    fall back to earlier batches. The ``documents`` table has one row per id, taken from the highest batch.
    """

    name = "index documents"

    def read(self, spark: SparkSession, store: str) -> DataFrame:
        return self._documents(spark, store).read()

    def _documents(self, spark: SparkSession, store: str) -> ParquetTable:
        return window_table(spark, f"{store}/documents", schemas.TRENDED_REPORT)

    def _publish(
        self, update: AggregateUpdate, ctx: _MicroBatchContext
    ) -> dict[int, int]:
        candidates = window_store(
            ctx.spark, f"{ctx.store}/candidates", schemas.BATCH_REPORT, "batch_id"
        )
        with temporary_folder(ctx.spark, "batches") as tmp_dir:
            df = materialize(
                report.first_row_per_window(
                    _materialize_report_parts(update, ctx.settings, tmp_dir)
                ),
                f"{tmp_dir}/rows",
            )
            changed_days = upsert_batch(
                candidates, df, ctx.micro_batch, ctx.pace
            ).partitions
            latest_df = latest_per_key(
                candidates.read_partitions(changed_days), ["timestamp"], _BATCH_KEY
            )
            self._documents(ctx.spark, ctx.store).replace_partitions(
                latest_df, regroup=True
            )
            return _count_rows_per_batch(df)


class _BatchLedger(BatchAnalysis):
    """One audit row per batch: messages read, records parsed and rejected, and expected report rows."""

    name = "ledger"

    def read(self, spark: SparkSession, store: str) -> DataFrame:
        return self._table(spark, store, DEFAULT_BATCHING).read()

    def _table(
        self, spark: SparkSession, store: str, batching: BatchingConfig
    ) -> ParquetTable:
        return ParquetTable(
            spark, f"{store}/results", schemas.LEDGER, batching.folders()
        )

    def _fold(
        self, messages: DataFrame, partitions: list[str], ctx: _MicroBatchContext
    ) -> AggregateUpdate:
        table = RunningAggregateTable(
            ctx.spark,
            f"{ctx.store}/counts",
            ledger.COUNTS_SCHEMA,
            ctx.batching.folders(),
        )
        counts = ledger.count_messages(messages, ctx.settings)
        return table.fold_into(partitions, counts, ctx.micro_batch, ledger.combine)

    def _publish(
        self, update: AggregateUpdate, ctx: _MicroBatchContext
    ) -> dict[int, int]:
        table = self._table(ctx.spark, ctx.store, ctx.batching)
        table.replace_partitions(ledger.build_batch_ledger(update.after))
        return _count_rows_per_batch(table.read(update.partitions))


REPORTS = _BatchReports()
INDEX = _BatchIndex()
LEDGER = _BatchLedger()

# Index each report row of each micro-batch as a separate document.
FEED_OPTIONS = IndexOptions(document_id=("batch_id", *report.REPORT_KEY))


def start_search_feed(
    spark: SparkSession,
    topic: str,
    index: str,
    checkpoint: str,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    settings: Settings = DEFAULTS,
    options: IndexOptions = FEED_OPTIONS,
) -> StreamingQuery:
    """Write each micro-batch's report to the search index at an ``elasticsearch://`` location.

    This job is stateless, so it doesn't wait for offset ranges to fill: each micro-batch is
    treated as one batch.
    """
    search_index = SearchIndex(index, options)

    def write_batch(batch_df: DataFrame, batch_id: int) -> WriteResult:
        with persisted(
            with_window(batch_df, settings.window).withColumn("batch_id", lit(batch_id))
        ) as requests:
            return search_index.write(
                report.with_row_trends(
                    report.build_report_parts(requests, settings, _BATCH_KEY)
                )
            )

    stream = metrics.with_dimensions(
        stream_records(spark, topic, pace.max_rows), settings
    )
    return start_foreach_batch(
        "search feed",
        stream.select(*schemas.CLASSIFIED_REQUEST.names),
        write_batch,
        checkpoint,
        pace,
    )
