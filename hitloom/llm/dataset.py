"""Read corpus tables from a dataset directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
