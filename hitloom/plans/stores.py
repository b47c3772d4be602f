"""The batch jobs around the stores. Each works on a new store under ``spark.checkpoint.dir``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from hitloom import schemas
from hitloom.jobs import backfill, bulk_loads, daily_load, rebuild
from hitloom.operators import raw_keys
from hitloom.operators.windows import with_day_bucket
from hitloom.sources.dataset import read_records, read_table
from hitloom.sources.log_files import restore_log_files
from hitloom.stores import raw
from hitloom.stores.metrics import document_store
from hitloom.stores.tables import ParquetTable
from hitloom.workspace import new_scratch_path, temporary_folder


def latest_request_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each raw store key (day, timestamp and IP)."""
    return raw_keys.deduplicate_by_raw_key(read_records(spark, data_dir)).select(
        "record_id", *schemas.STORED_RECORD.names
    )


def raw_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests, bytes and errors that would be lost to raw store key collisions each day."""
    return raw_keys.summarize_key_collisions(read_records(spark, data_dir))


def reconcile_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw store with the record feed, counting missing, extra and mismatched rows per day."""
    return raw_keys.reconcile(
        read_records(spark, data_dir), read_table(spark, data_dir, "raw_logs")
    )


def merge_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the record feed into a copy of the raw store and return its contents."""
    path = new_scratch_path(spark, "raw-store")
    store = raw.raw_store(spark, path)
    store.merge(read_table(spark, data_dir, "raw_logs"))
    bulk_loads.merge_records(read_records(spark, data_dir), path)
    return store.read()


def raw_logs_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's raw logs in descending timestamp order and return them with their position in the day."""
    table = raw.record_table(spark, new_scratch_path(spark, "clustered-logs"))
    raw.write_clustered(table, read_table(spark, data_dir, "raw_logs"))
    return raw.read_with_day_position(table)


def metric_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full report as search documents and return the stored documents."""
    path = new_scratch_path(spark, "documents")
    bulk_loads.merge_documents(read_records(spark, data_dir), path)
    return document_store(spark, path).read()


def backfill_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived lines to text files, backfill from them, and return the window summary."""
    job = backfill.Backfill(spark, new_scratch_path(spark, "backfill"))
    with temporary_folder(spark, "restored-logs") as temp_dir:
        job.load(
            restore_log_files(
                read_table(spark, data_dir, "access_lines"), f"{temp_dir}/logs"
            )
        )
    return job.windows.read()


def rebuild_metrics_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild traffic and trends from the raw store in two runs and return the stored metrics."""
    raw_logs = with_day_bucket(read_table(spark, data_dir, "raw_logs"))
    path = new_scratch_path(spark, "rebuilt-metrics")
    first_day, last_day = raw_logs.agg(F.min("day_bucket"), F.max("day_bucket")).first()
    if first_day is not None:
        split_day = first_day + (last_day - first_day) // 2
        rebuild.rebuild_days(raw_logs, path, first_day, split_day)
        rebuild.rebuild_days(raw_logs, path, split_day + timedelta(days=1), last_day)
    return rebuild.traffic_trends_table(spark, path).read()


def refresh_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records incrementally by arrival day and return the final contents of the traffic store."""
    traffic = daily_load.DailyTraffic(spark, new_scratch_path(spark, "daily-traffic"))
    records = read_records(spark, data_dir).filter(col("timestamp").isNotNull())
    load_schema = records.select("ip", "timestamp", "status", "bytes").schema
    with temporary_folder(spark, "arrivals") as temp_dir:
        # Partition the feed by arrival day up front to avoid a full scan on every load.
        staging_table = ParquetTable(
            spark, temp_dir, load_schema, {"arrival_day": to_date("received_at")}
        )
        for day in staging_table.append(records).partitions:
            traffic.load(staging_table.read([day]), date.fromisoformat(day))
    return traffic.read()
