"""Partitioned Parquet tables with idempotent writes.

A table has one writer at a time. Files become visible only when a Spark job commits, so lost
executors and retried tasks leave no partial output.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by
from pyspark.sql.types import StructType

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.functions.times import period_start
from hitloom.operators.bundles import BUNDLE, bundle_schema, unbundle_rows
from hitloom.operators.ordering import latest_per_key
from hitloom.session import persisted
from hitloom.workspace import Folder, new_folder

# After a shuffle by key, every task writes a file into every partition. With more partitions than
# this, a second shuffle is cheaper than the resulting small files.
MAX_PARTITIONS_PER_TASK = 16

# A multi-file partition is worth compacting if its average file size is below this threshold.
SMALL_FILE_BYTES = 4 << 20

# Marker directory under the table root. Identifies the staging copy of an unfinished rewrite, if any.
_PENDING_NAME = "_pending"

# Spark's encoding of partition values in directory names: escaped characters and the null placeholder.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WriteResult:
    """Summary of a write: row count, top-level partitions and leaf partition directories."""

    rows: int
    partitions: tuple[str, ...] = ()
    folders: frozenset[str] = field(default=frozenset(), compare=False)

    def __str__(self) -> str:
        bounds = dict.fromkeys(self.partitions[:1] + self.partitions[-1:])
        return f"{self.rows} rows written" + (
            f" under {' to '.join(bounds)}" if bounds else ""
        )


def period_partitioning(time_col: str, duration: timedelta) -> dict[str, Column]:
    """Return a partition spec for clock-aligned periods. Its name includes the duration, so tables reject a mismatch."""
    return {f"period_{duration.total_seconds():.0f}s": period_start(time_col, duration)}


def with_adjacent_partitions(
    partitions: Iterable[str], existing: list[str], *, before: int = 0, after: int = 0
) -> set[str]:
    """Return ``partitions`` plus up to ``before`` and ``after`` neighbours of each in the sorted ``existing`` list."""
    selected = set(partitions)
    for value in list(selected):
        selected.update(
            existing[
                max(bisect_left(existing, value) - before, 0) : bisect_right(
                    existing, value
                )
                + after
            ]
        )
    return selected


def _partition_dir_name(level: str, value: str | None) -> str:
    return f"{level}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or _NULL_PARTITION_VALUE)}"


class ParquetTable:
    """A directory of Parquet files with a declared schema.

    Args:
        spark: The Spark session used for reads.
        path: The table's root directory; it need not exist yet.
        schema: The columns that are written and read.
        partition_by: Partition column names, mapped to the expressions that derive them when they are
            missing from the input. A partition column that isn't in ``schema`` is hidden from readers.
            Methods identify partitions by the string value of the first partition column.
        sort_by: The sort order within each file.
        rows_per_file: The maximum number of rows per file, if any.
        bundled: For tables that also accept bundled rows, the columns that vary within a bundle.
            Bundles are stored as is and flattened on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, Column],
        sort_by: Sequence[Column | str] = (),
        rows_per_file: int | None = None,
        bundled: Sequence[str] = (),
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = dict(partition_by)
        self._sort_by = sort_by
        self._rows_per_file = rows_per_file
        self._bundled = bundled
        self._top_level = next(iter(partition_by))

    def partitions(self) -> list[str]:
        """Return the existing partitions, sorted as strings. Lists the table directory without opening any file."""
        prefix = f"{self._top_level}="
        staging = self._pending_copy()
        existing = {
            unquote(name.removeprefix(prefix))
            for name in self.folder.names()
            if name.startswith(prefix)
        }
        return sorted(existing.union(staging.partitions() if staging else ()))

    def fragmented(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the partitions made up of multiple small files, optionally checking only ``partitions``."""
        self._finish_rewrite()
        candidates = self.partitions() if partitions is None else partitions
        sizes = {
            value: self.folder.size_of(self._entry([value])) for value in candidates
        }
        return [
            value
            for value, (num_files, size) in sizes.items()
            if num_files > 1 and size < num_files * SMALL_FILE_BYTES
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` would be written to."""
        values = df.select(self.partition_by[self._top_level].alias("value")).distinct()
        return [value for (value,) in values.selectExpr("string(value)").collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or read ``partitions`` directly by path without listing the others."""
        if staging := self._pending_copy():
            selected = set(self.partitions() if partitions is None else partitions)
            staged = set(staging.partitions())
            return self.read_folders(
                [value] for value in selected - staged
            ).unionByName(staging.read(selected & staged))
        return self.read_folders(
            [[]] if partitions is None else ([value] for value in set(partitions))
        )

    def read_folders(self, partition_values: Iterable[Sequence[str]]) -> DataFrame:
        """Read partition directories, each identified by its partition column values."""
        return self._plain(self._stored(partition_values))

    def read_leading(self, partitions: Iterable[str]) -> DataFrame:
        """Read the first (minimum) row of each bundle, plus all unbundled rows, from ``partitions``."""
        self._finish_rewrite()
        df = self._stored([value] for value in set(partitions))
        return self._plain(
            df.withColumn(BUNDLE, F.slice(BUNDLE, 1, 1))
            if self._has_bundles(df)
            else df
        )

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows to the table."""
        self._finish_rewrite()
        return self._write(df, "append")

    def replace_partitions(
        self, df: DataFrame, *, regroup: bool = False
    ) -> WriteResult:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite).

        A crash can leave them partially overwritten, so ``df`` must not be derived from those partitions.
        ``regroup`` rebalances the rows into fewer, larger files. A large partition is still split over many tasks.
        """
        self._finish_rewrite()
        return self._write(df, "overwrite", regroup)

    def rewrite_partitions(
        self, df: DataFrame, *, regroup: bool = False
    ) -> WriteResult:
        """Like :meth:`replace_partitions`, but safe when ``df`` is derived from the partitions it overwrites.

        The rows are first committed to a staging copy under the table root. If the overwrite is then
        interrupted, readers use the staging copy for those partitions and the next write completes it.
        """
        self._finish_rewrite()
        with new_folder(
            self.folder.spark, f"{self.folder.path}/_copy", keep_on_error=True
        ) as path:
            staging_name = path.rpartition("/")[2]
            self._copy(staging_name).replace_partitions(df, regroup=regroup)
            self.folder.create(f"{_PENDING_NAME}/{staging_name}")
            return self._finish_rewrite()

    def replace_all(
        self, df: DataFrame, within: Callable[[str], bool] = lambda _: True
    ) -> WriteResult:
        """Overwrite the whole table, or the range of partitions matching ``within``, with ``df``."""
        return self.empty_all_but(self.replace_partitions(df), within)

    def empty_all_but(
        self, result: WriteResult, within: Callable[[str], bool] = lambda _: True
    ) -> WriteResult:
        """Truncate the partitions matching ``within`` that received no rows in the given write."""
        empty_df = self.read_folders([]).drop(*self.partition_by)
        for value in filter(within, self.partitions()):
            for subdir in set(self._innermost(self._entry([value]))) - result.folders:
                empty_df.write.parquet(f"{self.folder.path}/{subdir}", mode="overwrite")
        return result

    def _has_bundles(self, df: DataFrame) -> bool:
        return bool(self._bundled) and BUNDLE in df.columns

    def _plain(self, df: DataFrame) -> DataFrame:
        return (unbundle_rows(df) if self._has_bundles(df) else df).select(
            *self.schema.names
        )

    def _stored(self, partition_values: Iterable[Sequence[str]]) -> DataFrame:
        spark, root = self.folder.spark, self.folder.path
        paths = [
            f"{root}/{subdir}"
            for subdir in sorted(map(self._entry, partition_values))
            if self.folder.exists(subdir)
        ]
        if not paths:
            null_exprs = {
                column.name: f"CAST(NULL AS {column.dataType.simpleString()})"
                for column in self.schema
            }
            return spark.range(0).select(*alias_columns(**null_exprs)).limit(0)
        bundle_fields = (
            [bundle_schema(self.schema, self._bundled)[BUNDLE]] if self._bundled else []
        )
        return (
            spark.read.schema(StructType([*self.schema, *bundle_fields]))
            .option("basePath", root)
            .parquet(*paths)
        )

    def _entry(self, values: Sequence[str | None]) -> str:
        return "/".join(map(_partition_dir_name, self.partition_by, values))

    def _innermost(self, subdir: str) -> Iterator[str]:
        remaining_cols = list(self.partition_by)[subdir.count("/") + 1 :]
        if not remaining_cols:
            yield subdir
            return
        for name in Folder(self.folder.spark, f"{self.folder.path}/{subdir}").names():
            if name.startswith(f"{remaining_cols[0]}="):
                yield from self._innermost(f"{subdir}/{name}")

    def _copy(self, staging_name: str) -> "ParquetTable":
        path = f"{self.folder.path}/{staging_name}/rows"
        return ParquetTable(
            self.folder.spark,
            path,
            self.schema,
            self.partition_by,
            bundled=self._bundled,
        )

    def _pending_name(self) -> str | None:
        if not self.folder.exists(_PENDING_NAME):
            return None
        return Folder(
            self.folder.spark, f"{self.folder.path}/{_PENDING_NAME}"
        ).first_name_with("_copy")

    def _pending_copy(self) -> "ParquetTable | None":
        staging_name = self._pending_name()
        return staging_name and self._copy(staging_name)

    def _finish_rewrite(self) -> WriteResult:
        staging_name = self._pending_name()
        if staging_name is None:
            return WriteResult(0)
        result = self._write(self._copy(staging_name).read(), "overwrite")
        self.folder.rename(f"{_PENDING_NAME}/{staging_name}", f"{staging_name}/applied")
        return result

    def _write(self, df: DataFrame, mode: str, regroup: bool = False) -> WriteResult:
        levels = list(self.partition_by)
        existing_level = (
            self.folder.first_name_with("=") or self._top_level
        ).partition("=")[0]
        if existing_level != self._top_level:
            raise ValueError(
                f"{self.folder.path} is partitioned by {existing_level}, not by {self._top_level}"
            )
        missing_cols = {
            name: expr
            for name, expr in self.partition_by.items()
            if name not in df.columns
        }
        schema, count_expr = self.schema, "count(*)"
        if self._has_bundles(df):
            schema = bundle_schema(self.schema, self._bundled)
            count_expr = f"coalesce(sum(size({BUNDLE})), 0)"
        output_df = df.withColumns(missing_cols).select(
            *dict.fromkeys([*schema.names, *levels])
        )
        if regroup:
            output_df = output_df.hint("rebalance", *levels)
        observation = Observation()
        cast_type = (
            f"array<struct<{', '.join(f'{level}: string' for level in levels)}>>"
        )
        metrics = alias_columns(
            row_count=count_expr,
            folders=f"CAST(collect_set(struct({', '.join(levels)})) AS {cast_type})",
        )
        writer = (
            output_df.observe(observation, *metrics)
            .sortWithinPartitions(*levels, *self._sort_by)
            .write.mode(mode)
        )
        if self._rows_per_file:
            writer = writer.option("maxRecordsPerFile", self._rows_per_file)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, partitionBy=levels
        )
        count = observation.get["row_count"]
        leaves = observation.get["folders"]
        return WriteResult(
            count,
            tuple(sorted({values[0] for values in leaves})),
            frozenset(map(self._entry, leaves)),
        )


class BatchedTable(ParquetTable):
    """A streaming sink table. Each micro-batch writes its own subpartitions, which a retry overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, Column],
        sort_by: Sequence[Column | str] = (),
    ) -> None:
        super().__init__(
            spark,
            path,
            schema,
            {**partition_by, "micro_batch": col("micro_batch")},
            sort_by,
        )

    def add(self, df: DataFrame, batch_id: int) -> WriteResult:
        """Write one micro-batch."""
        return self.replace_partitions(df.withColumn("micro_batch", lit(batch_id)))


class AppendOnlyTable:
    """An append-only streaming sink for rows with unique keys, with support for small-file compaction.

    See :class:`KeyedTable` for the arguments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, Column],
        key: Sequence[str],
    ) -> None:
        self.schema = schema
        self._key = list(key)
        self._next_batch = None
        self.files = ParquetTable(
            spark, path, schemas.struct(schema, micro_batch=schemas.LONG), partition_by
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.files.read().select(*self.schema.names)

    def add(self, df: DataFrame, batch_id: int) -> WriteResult:
        """Append one micro-batch. The first after startup may be a replay, so rows it already wrote are skipped."""
        batch_df = df.select(
            *self.schema.names, lit(batch_id).cast("bigint").alias("micro_batch")
        )
        may_be_replay, self._next_batch = (
            batch_id != self._next_batch and self.files.folder.exists(),
            batch_id + 1,
        )
        if not may_be_replay:
            return self.files.append(batch_df)
        with persisted(batch_df):
            existing_df = self.files.read(self.files.partitions_of(batch_df)).filter(
                col("micro_batch") == batch_id
            )
            return self.files.append(batch_df.join(existing_df, self._key, "anti"))

    def compact(self) -> WriteResult:
        """Compact the partitions that have many small files."""
        fragmented = self.files.fragmented()
        return (
            self.files.rewrite_partitions(self.files.read(fragmented), regroup=True)
            if fragmented
            else WriteResult(0)
        )


@dataclass(frozen=True)
class AggregateUpdate:
    """The ``partitions`` that a micro-batch changed, with their rows ``before`` and ``after`` the update."""

    partitions: list[str]
    before: DataFrame
    after: DataFrame


class RunningAggregateTable:
    """Running aggregates that each micro-batch is merged into, so files don't accumulate with every batch.

    Each partition has two versions. A batch reads the latest version written by an earlier batch and overwrites
    the other, so it never overwrites its own input and sees the same input on replay. See
    :class:`ParquetTable` for the arguments; exactly one partition column is required.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, Column],
        sort_by: Sequence[Column | str] = (),
    ) -> None:
        self.schema = schema
        ((self._level, self._partition),) = partition_by.items()
        versioned_schema = schemas.struct(
            schema, as_of=schemas.LONG, version=schemas.INT
        )
        self._files = ParquetTable(
            spark,
            path,
            versioned_schema,
            {**partition_by, "version": col("version")},
            sort_by,
        )

    def fold(
        self,
        agg_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> AggregateUpdate:
        """Merge a micro-batch's partial aggregates into the table. ``combine`` sums rows with the same key."""
        with persisted(agg_df):
            return self.fold_into(
                self._files.partitions_of(agg_df), agg_df, batch_id, combine
            )

    def fold_into(
        self,
        partitions: list[str],
        agg_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> AggregateUpdate:
        """Like :meth:`fold`, for callers that already know the affected partitions."""
        prior_df = self._files.read(partitions).filter(col("as_of") < batch_id)
        versions_df = prior_df.groupBy(self._partition.cast("string")).agg(
            max_by("version", "as_of")
        )
        current_versions = dict(versions_df.collect())
        next_versions = {
            value: 1 - current_versions.get(value, 1) for value in partitions
        }
        before = self._read(current_versions)
        is_version_one = (
            col(self._level)
            .cast("string")
            .isin([value for value in next_versions if next_versions[value]])
        )
        merged_df = combine(before.unionByName(agg_df)).withColumn(
            self._level, self._partition
        )
        version_cols = {
            "as_of": lit(batch_id).cast("bigint"),
            "version": is_version_one.cast("int"),
        }
        self._files.replace_partitions(
            merged_df.withColumns(version_cols),
            regroup=len(partitions) > MAX_PARTITIONS_PER_TASK,
        )
        return AggregateUpdate(sorted(partitions), before, self._read(next_versions))

    def _read(self, versions: Mapping[str, int]) -> DataFrame:
        partition_values = (
            [value, str(version)] for value, version in versions.items()
        )
        return self._files.read_folders(partition_values).select(*self.schema.names)


class KeyedTable:
    """A table with one row per key, where a new row fully replaces the existing one.

    There are two write modes. :meth:`merge` is copy-on-write: it rewrites the affected partitions, which suits
    bulk loads. :meth:`upsert` is merge-on-read: it only appends files, so its cost depends on batch size rather
    than table size; :meth:`read` then filters out superseded rows until :meth:`compact` removes them.

    Args:
        key: The columns that identify a row, compared with null-safe equality. They must determine
            the row's partition.
        precedence: Extra ordering columns on upserted rows. For each key, the row with the highest
            values is kept, with ties broken by the latest batch. Merged rows have no precedence values.

    See :class:`ParquetTable` for the other arguments.
    """

    # The micro-batch that upserted a row; null once the row is known to be unique for its key.
    _BATCH = "upserted_in"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, Column],
        key: Sequence[str],
        precedence: StructType | None = None,
        sort_by: Sequence[Column | str] = (),
    ) -> None:
        self.schema = schema
        self._key = list(key)
        self._recency = schemas.struct(
            precedence or StructType(), **{self._BATCH: schemas.LONG}
        )
        self.files = ParquetTable(
            spark, path, schemas.struct(schema, self._recency), partition_by, sort_by
        )
        # The latest batch id for each partition that this writer has upserted and not yet compacted.
        self._upserted: dict[str, int] = {}
        self._knows_all_upserts = False

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest row per key, optionally from ``partitions`` only. Only uncompacted partitions are shuffled."""
        selected = set(self.files.partitions() if partitions is None else partitions)
        uncompacted = self._partitions_where(isnotnull(self._BATCH), selected)
        compacted_df = self.files.read(selected - set(uncompacted))
        return compacted_df.unionByName(self._current(uncompacted, None)).select(
            *self.schema.names
        )

    def read_partitions(
        self, partitions: Iterable[str], *, before_batch: int | None = None
    ) -> DataFrame:
        """Read the current rows of ``partitions``, or their snapshot before a micro-batch that may be replayed."""
        return self._current(partitions, before_batch).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch_id: int) -> WriteResult:
        """Upsert one micro-batch. Batch ids must not decrease; replaying a batch is idempotent."""
        result = self.files.append(self._stamped(df, batch_id))
        self._upserted |= {
            value or _NULL_PARTITION_VALUE: batch_id for value in result.partitions
        }
        return result

    def merge(
        self,
        df: DataFrame,
        *,
        last_by: Sequence[str] = (),
        partitions: Sequence[str] = (),
    ) -> WriteResult:
        """Merge ``df`` by rewriting the affected partitions, leaving them compacted.

        Keys must be unique unless ``last_by`` names columns to deduplicate by, keeping the highest values.
        If all affected ``partitions`` are known, pass them to avoid an extra scan of ``df``.
        """
        if not last_by and not self.files.partitions():
            null_recency_cols = {
                column.name: lit(None).cast(column.dataType) for column in self._recency
            }
            return self.files.replace_partitions(df.withColumns(null_recency_cols))
        affected_partitions = partitions or self.files.partitions_of(df)
        incoming_df = df.select(
            *self.schema.names, *last_by, lit(True).alias("_is_new")
        )
        combined_df = incoming_df.unionByName(
            self.files.read(affected_partitions), allowMissingColumns=True
        )
        merged_df = latest_per_key(
            combined_df, self._key, ["_is_new", *last_by, *self._recency.names]
        )
        needs_rebalance = len(affected_partitions) > MAX_PARTITIONS_PER_TASK
        return self.files.rewrite_partitions(
            self._stamped(merged_df, None), regroup=needs_rebalance
        )

    def compact(self, *, before_batch: int | None = None) -> WriteResult:
        """Rewrite the partitions that contain upserts or many small files, dropping superseded rows.

        If ``before_batch`` is set, upserts from that batch onward are preserved so it can still be replayed.
        """
        return self._compact(before_batch, None)

    def compact_upserts(self, before_batch: int) -> WriteResult:
        """Run :meth:`compact` incrementally from the stream that writes the table, so cost scales with its batches.

        Only the first call after startup scans the whole table; later calls read just the partitions upserted since.
        """
        result = self._compact(
            before_batch, list(self._upserted) if self._knows_all_upserts else None
        )
        self._upserted = {
            value: batch_id
            for value, batch_id in self._upserted.items()
            if batch_id >= before_batch
        }
        self._knows_all_upserts = True
        return result

    def _compact(
        self, before_batch: int | None, partitions: Sequence[str] | None
    ) -> WriteResult:
        batch_col = col(self._BATCH)
        is_compactable = (
            batch_col.isNotNull() if before_batch is None else batch_col < before_batch
        )
        to_compact = {
            *self.files.fragmented(partitions),
            *self._partitions_where(is_compactable, partitions),
        }
        if not to_compact:
            return WriteResult(0)
        compacted_df = self._stamped(self._current(to_compact, before_batch), None)
        recent_df = self.files.read(to_compact).filter(
            batch_col.isNotNull() & ~is_compactable
        )
        return self.files.rewrite_partitions(
            compacted_df.unionByName(recent_df), regroup=True
        )

    def _partitions_where(
        self, condition: Column, partitions: Iterable[str] | None = None
    ) -> list[str]:
        # Parquet statistics let Spark skip compacted files, so only their footers are read.
        return self.files.partitions_of(self.files.read(partitions).filter(condition))

    def _stamped(self, df: DataFrame, batch_id: int | None) -> DataFrame:
        return df.withColumn(self._BATCH, lit(batch_id).cast("bigint"))

    def _current(
        self, partitions: Iterable[str], before_batch: int | None
    ) -> DataFrame:
        df = self.files.read(partitions)
        if before_batch is not None:
            df = df.filter(isnull(self._BATCH) | (col(self._BATCH) < before_batch))
        return latest_per_key(df, self._key, self._recency.names)
