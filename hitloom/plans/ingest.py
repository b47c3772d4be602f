"""Ingestion, export and feed quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitloom.functions.times import to_utc
from hitloom.jobs import recovery
from hitloom.jobs.bulk_loads import export_json_lines
from hitloom.operators import feed_health, json_records, parsing
from hitloom.sources.dataset import read_records, read_table
from hitloom.stores.raw import line_records, quarantine
from hitloom.workspace import new_scratch_path


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic payloads to text and flag those in which invalid bytes were replaced."""
    decoded = parsing.decode_messages(read_table(spark, data_dir, "log_messages"))
    return decoded.select("msg_partition", "msg_offset", "line", "was_repaired")


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid access log lines into typed records."""
    return parsing.parse_lines(
        read_table(spark, data_dir, "access_lines").drop("file_name")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines rejected by the parser to a quarantine table and return its contents."""
    table = quarantine(spark, new_scratch_path(spark, "quarantine"))
    rejected = parsing.get_rejected_lines(
        parsing.inspect_lines(read_table(spark, data_dir, "access_lines"))
    )
    table.replace_partitions(rejected)
    return table.read()


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse quarantined lines with a lenient pattern and return the requests recovered to the record store."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    store_path = new_scratch_path(spark, "line-records")
    recovery.load_lines(
        read_table(spark, data_dir, "access_lines"), quarantine_path, store_path
    )
    recovery.recover_lines(spark, quarantine_path, store_path)
    return (
        line_records(spark, store_path)
        .read()
        .filter("is_recovered")
        .drop("is_recovered")
    )


def parse_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's logged and UTC timestamps, so servers can be compared across time zones."""
    logged_time = col("timestamp")
    offset = col("offset_minutes")
    return (
        parsing.inspect_lines(read_table(spark, data_dir, "access_lines"))
        .filter(logged_time.isNotNull())
        .select(
            "line_id",
            logged_time.alias("logged_time"),
            offset,
            to_utc(logged_time, offset).alias("utc_time"),
        )
        .withColumn("day_bucket", col("utc_time").cast("date"))
    )


def log_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log file's line counts by parse outcome and the time range it covers."""
    return feed_health.summarize_files(read_table(spark, data_dir, "access_lines"))


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records as JSON Lines files and return each JSON body with its record ID."""
    records = read_records(spark, data_dir)
    export_json_lines(records, new_scratch_path(spark, "json-export"))
    return json_records.to_json_bodies(records).select("record_id", "body")


def import_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON bodies into typed records, nulling invalid fields and dropping rows without a timestamp."""
    return json_records.from_json_bodies(read_table(spark, data_dir, "json_records"))


def combined_feed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the file, topic and JSON feeds into one traffic series with per-feed request counts."""
    return feed_health.combined_traffic(
        {
            "file": parse_access_lines(spark, data_dir),
            "topic": parsing.parse_messages(
                read_table(spark, data_dir, "log_messages")
            ),
            "json": import_json_records(spark, data_dir),
        }
    )


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, placeholder and distinct values per record field and arrival day."""
    return feed_health.profile_data_quality(read_records(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in topic offsets, which indicate lost messages that a consumer would silently skip."""
    return feed_health.find_offset_gaps(read_table(spark, data_dir, "log_messages"))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record lateness per window and how many records a ten-minute watermark would drop."""
    return feed_health.audit_late_records(read_records(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag between event time and arrival time."""
    return feed_health.ingest_lag(read_records(spark, data_dir))
