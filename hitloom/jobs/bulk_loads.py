"""Bulk upserts into the raw and document stores, and JSON-lines import and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitloom import schemas
from hitloom.operators import metrics, raw_keys, report
from hitloom.operators.json_records import from_json_bodies, to_json_bodies
from hitloom.settings import DEFAULTS, Settings
from hitloom.sources.log_files import read_log_files
from hitloom.stores.metrics import document_store
from hitloom.stores.raw import raw_store, record_table
from hitloom.stores.tables import WriteResult

_PARTITIONED_DOCUMENT_SCHEMA = schemas.struct(schemas.DOCUMENT, day_bucket=schemas.DATE)


def merge_records(records_df: DataFrame, store_path: str) -> WriteResult:
    """Upsert received records into the raw store. Records with an incomplete key are dropped."""
    valid_df = raw_keys.filter_complete_keys(records_df)
    return raw_store(records_df.sparkSession, store_path).merge(
        valid_df, last_by=raw_keys.ARRIVAL_ORDER
    )


def merge_documents(
    records_df: DataFrame, store_path: str, settings: Settings = DEFAULTS
) -> WriteResult:
    """Upsert the records' 32-column report into the document store. Flags are computed before downcasting."""
    classified_df = metrics.classify(records_df, settings)
    store = document_store(records_df.sparkSession, store_path)
    report_parts = report.materialize_totals(
        report.build_report_parts(classified_df, settings)
    )
    report_df = report.with_window_trends(
        report_parts, filed_by=store.files.partition_by
    )
    # Finding the day partitions to rewrite is much cheaper from the input records than from the report.
    affected_days = (
        store.files.partitions_of(classified_df) if store.files.partitions() else []
    )
    return store.merge(
        schemas.conform_to_schema(report_df, _PARTITIONED_DOCUMENT_SCHEMA),
        partitions=affected_days,
    )


def export_json_lines(records_df: DataFrame, output_dir: str) -> None:
    """Write records with a non-null timestamp to a new directory as JSON-lines files."""
    to_json_bodies(records_df).select("body").write.text(output_dir, lineSep="\n")


def import_json_lines(
    spark: SparkSession, input_dir: str, table_path: str
) -> WriteResult:
    """Load parseable JSON-lines records into a record table, overwriting the affected day partitions."""
    json_df = read_log_files(spark, input_dir).select(col("line").alias("body"))
    return record_table(spark, table_path).replace_partitions(from_json_bodies(json_df))
