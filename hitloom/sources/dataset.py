"""Readers for the tables in a dataset directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hitloom import schemas

TABLE_SCHEMAS = {
    "log_records": schemas.RECEIVED_RECORD,
    "log_messages": schemas.MESSAGE,
    "access_lines": schemas.LINE,
    "json_records": schemas.JSON_BODY,
    "raw_logs": schemas.STORED_RECORD,
    "client_labels": schemas.CLIENT_LABEL,
    "incidents": schemas.INCIDENT,
    "class_rules": schemas.CLASS_RULE,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed request records, the input to most queries."""
    return read_table(spark, data_dir, "log_records")
