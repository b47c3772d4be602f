"""Log shipper that publishes new log files to the topic as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.operators.parsing import drop_blank_lines
from hitloom.sources.log_files import stream_log_files
from hitloom.sources.topics import FolderTopic, open_topic, stream_folder
from hitloom.streaming.runtime import Pace, start_foreach_batch

# Default topic name and message key.
DEFAULT_TOPIC = "logs-topic"
DEFAULT_KEY = "log"

# Log file row counts are unknown, so each batch reads all available files.
SHIPPER_STREAM_CONFIG = Pace(max_rows=None)


def lines_to_messages(lines: DataFrame, key: str | None = DEFAULT_KEY) -> DataFrame:
    """Convert each non-blank line, including malformed ones, to a message with a trimmed UTF-8 payload."""
    message_columns = alias_columns(
        msg_key=lit(key).cast("binary"), payload=col("line").cast("binary")
    )
    return drop_blank_lines(lines).select("line_id", *message_columns)


def start_shipper(
    spark: SparkSession,
    log_dir: str,
    topic: str,
    checkpoint: str,
    pace: Pace = SHIPPER_STREAM_CONFIG,
    *,
    key: str | None = DEFAULT_KEY,
    numbered: bool = False,
) -> StreamingQuery:
    """Publish the lines of each new file in ``log_dir``. Already published files are skipped on restart.

    Args:
        topic: The topic location, in a format accepted by :func:`hitloom.sources.topics.open_topic`.
        key: The key for every message. On Kafka a constant key preserves line order but uses only one
            partition; ``None`` distributes messages across partitions.
        numbered: If true, read Parquet files with ``line_id`` and ``line`` columns instead of plain text.
    """
    lines = (
        stream_folder(spark, log_dir, schemas.LINE)
        if numbered
        else stream_log_files(spark, log_dir)
    )
    sink = open_topic(spark, topic)
    own_store = topic if isinstance(sink, FolderTopic) else None
    return start_foreach_batch(
        "shipper",
        lines_to_messages(lines, key),
        sink.publish,
        checkpoint,
        pace,
        own_store=own_store,
    )
