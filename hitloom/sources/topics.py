"""Log topics backed by Kafka, or by a Parquet directory when no broker is available."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.functions.times import from_instant
from hitloom.operators.parsing import parse_messages
from hitloom.sources.log_files import UNLIMITED_FILE_AGE_OPTIONS
from hitloom.stores.connectors import send
from hitloom.stores.tables import ParquetTable, WriteResult

# File streams are rate-limited by file count, so enforcing a row limit requires capping the rows per file.
# Several files of this size fit in a default-sized micro-batch.
ROWS_PER_FILE = 2_500

# Number of low bits in ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_BITS = 33


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_rows: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories, oldest file first.

    Each micro-batch reads as many files of ``ROWS_PER_FILE`` rows as fit in ``max_rows``, and at least one.
    """
    if max_rows:
        options["maxFilesPerTrigger"] = str(max(1, max_rows // ROWS_PER_FILE))
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS, **options)
        .parquet(path)
    )


class KafkaTopic:
    """A Kafka topic at ``kafka://host:port[,host:port]/name``. Requires the ``spark-sql-kafka-0-10`` package.

    Query parameters become connector options, e.g. ``kafka://broker:9093/logs?kafka.security.protocol=SSL``.
    """

    SCHEME = "kafka://"

    def __init__(self, spark: SparkSession, location: str) -> None:
        url = urlsplit(location)
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": url.netloc,
            **dict(parse_qsl(url.query)),
        }
        self.name = url.path.strip("/")

    def stream(self, max_rows: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, skipping offsets no longer available on the broker."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Split offset ranges so that a skewed topic partition is still read by multiple tasks.
            "minPartitions": self._spark.sparkContext.defaultParallelism,
            **({"maxOffsetsPerTrigger": max_rows} if max_rows else {}),
            **self._options,
        }
        messages = self._spark.readStream.format("kafka").options(**options).load()
        return messages.select(
            *alias_columns(
                msg_offset=col("offset"),
                msg_partition=col("partition").cast("bigint"),
                topic=col("topic"),
                msg_key=col("key"),
                payload=col("value"),
                broker_time=from_instant(col("timestamp")),
            )
        )

    def publish(self, messages: DataFrame, batch_id: int) -> WriteResult:
        """Publish ``msg_key`` and ``payload`` with at-least-once delivery: a retried batch is sent again."""
        options = {"topic": self.name, **self._options}
        return send(
            messages.select(*alias_columns(key=col("msg_key"), value=col("payload"))),
            "kafka",
            options,
        )


class FolderTopic:
    """A topic backed by a Parquet directory. The directory name is the topic name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partitioning = {"batch": col("batch")}
        self._table = ParquetTable(
            spark,
            path,
            schemas.PUBLISHED_MESSAGE,
            partitioning,
            rows_per_file=ROWS_PER_FILE,
        )
        self.name = self._table.folder.path.rpartition("/")[2]

    def stream(self, max_rows: int | None = None) -> DataFrame:
        """Stream messages starting from the oldest file, skipping files deleted before they are read."""
        folder = self._table.folder
        if not folder.exists():
            folder.create()
        return stream_folder(
            folder.spark,
            folder.path,
            schemas.MESSAGE,
            max_rows,
            ignoreMissingFiles="true",
        )

    def publish(self, messages: DataFrame, batch_id: int) -> WriteResult:
        """Write ``line_id``, ``msg_key`` and ``payload`` exactly once per batch.

        Each write task acts as a topic partition. Offsets increase within a partition, with gaps between batches.
        """
        # Batch directories are committed atomically. Rewriting one would expose new file names to consumers.
        if self._table.folder.exists(f"batch={batch_id}"):
            return WriteResult(0)
        row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        metadata_cols = {
            "batch": lit(batch_id),
            "msg_offset": row_index + (batch_id << _ROW_BITS),
            "msg_partition": spark_partition_id().cast("bigint"),
            "topic": lit(self.name),
            "broker_time": from_instant(current_timestamp()),
        }
        return self._table.replace_partitions(messages.withColumns(metadata_cols))

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self._table.read()


def open_topic(spark: SparkSession, location: str) -> KafkaTopic | FolderTopic:
    """Return a ``KafkaTopic`` for a ``kafka://`` location, otherwise a ``FolderTopic``."""
    return (
        KafkaTopic(spark, location)
        if str(location).startswith(KafkaTopic.SCHEME)
        else FolderTopic(spark, location)
    )


def stream_records(
    spark: SparkSession, location: str, max_rows: int | None = None
) -> DataFrame:
    """Stream parsed records from a topic, dropping messages that fail to parse."""
    return parse_messages(open_topic(spark, location).stream(max_rows))
