"""Nest wide rows that differ in only a few columns so that their shared columns are stored once.

A bundle consists of the shared columns plus ``BUNDLE``, a sorted array with one struct per original row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

BUNDLE = "bundle"

# Large enough to amortise the shared columns, small enough for a reader to hold thousands of bundles in memory.
BUNDLE_ROWS = 64


def bundle_schema(schema: StructType, nested_cols: Sequence[str]) -> StructType:
    """Return ``schema`` with ``nested_cols`` moved into the ``BUNDLE`` array of structs."""
    shared_schema = StructType(
        [field for field in schema if field.name not in nested_cols]
    )
    return shared_schema.add(
        BUNDLE, ArrayType(StructType([schema[name] for name in nested_cols]))
    )


def bundle_rows(df: DataFrame, nested_cols: Sequence[str]) -> DataFrame:
    """Group rows that differ only in ``nested_cols`` into bundles of at most ``BUNDLE_ROWS`` rows.

    Each group is sorted by a single task, so large groups need an extra column, such as a salt, to split them.
    """
    shared_cols = [name for name in df.columns if name not in nested_cols]
    row_number = F.row_number().over(
        Window.partitionBy(*shared_cols).orderBy(*nested_cols)
    )
    return (
        df.withColumn("_bundle_number", ceil(row_number / BUNDLE_ROWS))
        .groupBy(*shared_cols, "_bundle_number")
        .agg(sort_array(collect_list(struct(*nested_cols))).alias(BUNDLE))
        .drop("_bundle_number")
    )


def unbundle_rows(df: DataFrame) -> DataFrame:
    """Explode bundles, reversing :func:`bundle_rows`. Rows with a null or missing ``BUNDLE`` pass through."""
    if BUNDLE not in df.columns:
        return df
    nested_fields = {
        name: col(BUNDLE)[name] for name in df.schema[BUNDLE].dataType.elementType.names
    }
    flattened_cols = {
        name: coalesce(field, name) if name in df.columns else field
        for name, field in nested_fields.items()
    }
    return (
        df.withColumn(BUNDLE, explode_outer(BUNDLE))
        .withColumns(flattened_cols)
        .drop(BUNDLE)
    )
