"""Order-dependent operators that avoid shuffling an entire group or table into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from hitloom.session import get_shuffle_partitions
from hitloom.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a large group shuffles only
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls rank lowest."""
    return top_n_per_group(
        df, key_cols, [desc(name) for name in order], 1, "_recency"
    ).drop("_recency")


def with_lookback(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    depth: int,
    order: Sequence[str],
    blocks: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add window function columns that look back at most ``depth`` rows, computed block by block.

    Most rows only need preceding rows from their own block. The first ``depth`` rows of a block also
    depend on the last ``depth`` rows of earlier blocks, however far back those are. Only these boundary
    rows are processed recursively with the next coarser blocks, and finally as a single series.

    Args:
        df: Input with one series for each value of ``by``.
        build_columns: Builds the new columns from an ordered window spec.
        depth: Maximum number of rows that any new column looks back.
        order: Columns that order a series, without ties.
        blocks: Expressions that partition a series into contiguous blocks, from finest to coarsest.
        by: Columns that identify a series.
    """
    if not blocks:
        return df.withColumns(build_columns(Window.partitionBy(*by).orderBy(*order)))

    block_col, is_head_col, is_tail_col = (
        f"_{role}_{len(blocks)}" for role in ("block", "opens", "closes")
    )
    block_window = Window.partitionBy(*by, block_col).orderBy(*order)
    flagged_rows = df.withColumn(block_col, blocks[0]).withColumn(
        is_head_col, F.row_number().over(block_window) <= depth
    )
    non_head_rows = (
        flagged_rows.withColumns(build_columns(block_window))
        .filter(~col(is_head_col))
        .drop(block_col)
    )
    boundary_rows = (
        flagged_rows.withColumn(
            is_tail_col, lead(is_head_col, depth).over(block_window).isNull()
        )
        .filter(col(is_head_col) | col(is_tail_col))
        .drop(block_col, is_tail_col)
    )
    head_rows = with_lookback(
        boundary_rows, build_columns, depth=depth, order=order, blocks=blocks[1:], by=by
    ).filter(is_head_col)
    return non_head_rows.unionByName(head_rows).drop(is_head_col)


def with_running_max(
    df: DataFrame,
    value_col: str,
    order: Sequence[str],
    output_col: str,
    path: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` in ``order``, including the current row.

    Rows are split into evenly sized range partitions. Each is scanned independently and combined with the
    maximum of the preceding ones. Rows that tie in ``order`` must be exact duplicates, so they can be split
    across partitions to avoid skew. The partitioned rows are materialized at ``path``.
    """
    # Sort first so that row IDs are deterministic across task retries.
    rows_with_id = df.sortWithinPartitions(*order).withColumn(
        "_copy", monotonically_increasing_id()
    )
    partitioned_rows = rows_with_id.repartitionByRange(*order, "_copy")
    # Range boundaries are sampled, so materialize to disk to give both downstream plans the same partitioning.
    partitioned_rows = materialize(
        partitioned_rows.select(*df.columns, spark_partition_id().alias("_range")), path
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per shuffle partition, regardless of data size.
    preceding_maxima = (
        partitioned_rows.groupBy("_range")
        .agg(F.max(value_col).alias("_peak"))
        .select("_range", F.max("_peak").over(preceding_window).alias("_carried"))
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_rows.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_range"
        )
        .withColumn("_within", F.max(value_col).over(running_window))
        .join(broadcast(preceding_maxima), "_range")
        .select(*df.columns, greatest("_within", "_carried").alias(output_col))
    )
