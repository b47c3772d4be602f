"""Stores for per-window metrics, partitioned by the day or period of the window start."""

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from hitloom import schemas
from hitloom.functions.times import DAY
from hitloom.operators.metrics import DIMENSIONS
from hitloom.settings import Settings
from hitloom.stores.tables import KeyedTable, ParquetTable, period_partitioning


def window_day_partitioning() -> dict[str, Column]:
    """Return the daily partition spec for window tables."""
    return {"day_bucket": to_date("window_start")}


def window_period_partitioning(
    settings: Settings, period: timedelta | None = None
) -> dict[str, Column]:
    """Return the partition spec for tables overwritten per window, or per longer period of whole windows."""
    period = period or settings.window
    if period % settings.window or DAY % period:
        raise ValueError(
            f"period must be a multiple of the window and divide a day, got {period}"
        )
    return period_partitioning("window_start", period)


def window_table(spark: SparkSession, path: str, schema: StructType) -> ParquetTable:
    """Return a window table that is only updated by overwriting whole daily partitions."""
    return ParquetTable(spark, path, schema, window_day_partitioning())


def window_store(
    spark: SparkSession, path: str, schema: StructType, *dimensions: str
) -> KeyedTable:
    """Return a table upserted by ``window_start`` and ``dimensions``, with one row per key."""
    return KeyedTable(
        spark, path, schema, window_day_partitioning(), ["window_start", *dimensions]
    )


def document_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table of report rows that uses the search index schema."""
    return window_store(spark, path, schemas.DOCUMENT, *DIMENSIONS)


def sketch_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table of hourly request counts and sketches for estimating unique visitors over any time range."""
    return ParquetTable(
        spark, path, schemas.HOURLY_SKETCH, {"day_bucket": to_date("hour_start")}
    )
