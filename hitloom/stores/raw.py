"""Stores for individual requests and rejected lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.operators.raw_keys import RAW_KEY
from hitloom.stores.tables import AppendOnlyTable, KeyedTable, ParquetTable, WriteResult
from hitloom.workspace import materialize

# Deduplication order: for messages with the same key, keep the last one to reach the broker.
MESSAGE_ARRIVAL = schemas.struct(
    broker_time=schemas.TIMESTAMP_NTZ,
    msg_partition=schemas.LONG,
    msg_offset=schemas.LONG,
)


def _day_partitioning() -> dict[str, Column]:
    return {"day_bucket": col("day_bucket")}


def newest_first_order() -> list[Column]:
    """Return the sort order of requests within a daily partition."""
    return [desc("timestamp"), asc("ip")]


def raw_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return a request table keyed by day, timestamp and IP address. Each file is sorted newest first."""
    return KeyedTable(
        spark,
        path,
        schemas.STORED_RECORD,
        _day_partitioning(),
        RAW_KEY,
        MESSAGE_ARRIVAL,
        newest_first_order(),
    )


def record_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a request table partitioned by day, without deduplication. Each file is sorted newest first."""
    return ParquetTable(
        spark, path, schemas.STORED_RECORD, _day_partitioning(), newest_first_order()
    )


def line_records(spark: SparkSession, path: str) -> ParquetTable:
    """Return a day-partitioned table of records with their ``line_id``, flagged if recovered from quarantine."""
    return ParquetTable(
        spark, path, schemas.LINE_RECORD, _day_partitioning(), ["line_id"]
    )


def archive(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return an append-only table of all requests from a topic, partitioned by day."""
    return AppendOnlyTable(
        spark,
        path,
        schemas.ARCHIVED_RECORD,
        _day_partitioning(),
        ["msg_offset", "msg_partition"],
    )


def quarantine(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table of rejected lines, partitioned by rejection reason."""
    return ParquetTable(spark, path, schemas.REJECTED_LINE, {"reason": col("reason")})


def write_clustered(table: ParquetTable, records: DataFrame) -> WriteResult:
    """Overwrite daily partitions of a :func:`record_table` with rows sorted across files.

    Range partitioning lets multiple tasks write, and later read, a high-volume day.
    """
    return table.replace_partitions(
        records.repartitionByRange("day_bucket", *newest_first_order())
    )


def read_with_day_position(
    table: ParquetTable, days: list[str] | None = None
) -> DataFrame:
    """Read rows written by :func:`write_clustered`, adding ``day_position``, the 1-based row number per day.

    To avoid re-sorting the rows, the position is computed from the row's index within its file plus
    the row count of that day's preceding files.
    """
    df = table.read(days)
    if not df.inputFiles():
        return df.withColumn("day_position", lit(None).cast("bigint"))
    df = df.select(
        "*",
        *alias_columns(
            _file=col("_metadata.file_name"), _index=col("_metadata.row_index")
        ),
    )
    first_row_aggs = {
        name: f"max({name}) FILTER (WHERE _index = 0)" for name in ("timestamp", "ip")
    }
    file_stats = df.groupBy("day_bucket", "_file").agg(
        *alias_columns(_rows="count(*)", **first_row_aggs)
    )
    day_window = Window.partitionBy("day_bucket").orderBy(*newest_first_order())
    offsets = file_stats.select(
        "day_bucket",
        "_file",
        (F.sum("_rows").over(day_window) - col("_rows")).alias("_before"),
    )
    position = (col("_before") + col("_index") + 1).alias("day_position")
    return df.join(materialize(offsets), ["day_bucket", "_file"]).select(
        *table.schema.names, position
    )
