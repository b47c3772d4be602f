"""Readers for plain-text log files. Lines are split on line feeds only, so carriage returns are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hitloom.functions.columns import alias_columns
from hitloom.functions.text import decode_utf8

# By default, a file stream silently skips files over a week older than the newest one it has seen, which is
# common for restored or copied logs. An effectively unlimited age avoids this, but every file name is tracked.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def _as_lines(
    text_df: DataFrame, file_name_col: str = "_metadata.file_path"
) -> DataFrame:
    # File splits are read independently, so line numbers are unavailable.
    return text_df.select(
        *alias_columns(
            line_id=lit(None).cast("bigint"),
            file_name=col(file_name_col).cast("string"),
            line=decode_utf8(col("value")),
        )
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from plain or compressed files under a directory or glob, with a null ``line_id``."""
    return _as_lines(spark.read.options(**_READ_OPTIONS).text(path))


def stream_log_files(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a directory, regardless of file age.

    Each file is read only once, so use this on rotated logs, not on a file that a server is still appending to.
    """
    rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
    return _as_lines(
        spark.readStream.options(
            **_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS, **rate_limit
        ).text(path)
    )


def restore_log_files(lines: DataFrame, path: str) -> DataFrame:
    """Write lines as text files to a new directory and read them back, preserving ``file_name``."""
    lines.select("line", "file_name").write.partitionBy("file_name").text(
        path, lineSep="\n"
    )
    text_df = lines.sparkSession.read.text(path, lineSep="\n")
    return (
        _as_lines(text_df, "file_name")
        if "file_name" in text_df.columns
        else _as_lines(text_df)
    )
