"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hitloom.functions.columns import unique_column_name

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 16
# The salts used by each group are tracked in a 64-bit mask.
_SALTS = 64


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's uncompressed size is at most ``BROADCAST_BYTES``. Scans the table once."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size allows it; otherwise leave it to a shuffle join."""
    return broadcast(table) if fits_broadcast(table) else table


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    aggregates: Sequence[Column] = (),
    refine: Callable[[DataFrame], DataFrame] = lambda df: df,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's aggregates without shuffling the whole group into one partition.

    Rows are salted by a hash of ``salt_by``, which must be deterministic and vary within a group.
    Aggregates are replicated only to the salts a group uses, so small groups add no overhead.
    ``refine`` receives one row per group; it may filter rows and add columns, but must not drop columns.
    """
    salt_col = unique_column_name(rows, "salt")
    mask_col = unique_column_name(rows, "salts")
    salted_df = rows.withColumn(
        salt_col, pmod(xxhash64(*salt_by), lit(_SALTS)).cast("int")
    )
    groups_df = refine(
        salted_df.groupBy(*keys).agg(
            expr(f"bit_or(shiftleft(1L, {salt_col}))").alias(mask_col), *aggregates
        )
    )
    used_salts = F.filter(
        sequence(lit(0), lit(_SALTS - 1)), lambda bit: getbit(mask_col, bit) == 1
    )
    return salted_df.join(
        groups_df.withColumn(salt_col, explode(used_salts)).drop(mask_col),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join skewed rows to a lookup with few rows per key, using a broadcast join if it fits and salting otherwise.

    The lookup is read twice, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return with_group_aggregates(
        rows, keys, salt_by, refine=lambda df: df.join(lookup_df, list(keys)), how=how
    )
