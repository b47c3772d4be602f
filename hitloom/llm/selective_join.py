"""Join large rows, such as documents, to a table that matches few of them without shuffling the rest."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hitloom.functions.columns import unique_column_name
from hitloom.operators.skew import fits_broadcast

# Maximum Bloom filter size in rows of two longs, which bounds the broadcast size. The false positive rate
# is about 5% at ten million IDs and approaches 100% at a hundred million.
FILTER_WORDS = 1 << 20
# Bit offsets in an ID's hash from which its three Bloom filter bit positions are read.
_BIT_FIELDS = (46, 52, 58)


def join_selected(
    rows: DataFrame, selected: DataFrame, how: str = "inner"
) -> DataFrame:
    """Perform an ``inner``, ``semi`` or ``anti`` join on ``doc_id``, which must have the same type on both sides.

    ``selected`` is read several times, so it should be persisted. If it is too large to broadcast, a Bloom filter
    of its IDs is broadcast instead, and only rows that pass are shuffled for the exact join. The result is the same.
    """
    if how not in ("inner", "semi", "anti"):
        raise ValueError(f"the join must be inner, semi or anti, not {how}")
    if fits_broadcast(selected):
        return rows.join(broadcast(selected), "doc_id", how)
    joined = _apply_bloom_filter(rows, selected, "semi").join(
        selected.hint("merge"), "doc_id", how
    )
    return (
        joined.unionByName(_apply_bloom_filter(rows, selected, "anti"))
        if how == "anti"
        else joined
    )


def _apply_bloom_filter(rows: DataFrame, selected: DataFrame, how: str) -> DataFrame:
    """Return possible matches (``semi``) or definite non-matches (``anti``). Each ID's bits share one 64-bit word."""
    id_hash = xxhash64("doc_id")
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    word_index = pmod(id_hash, lit(FILTER_WORDS))
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(id_hash, bit_offset) for bit_offset in _BIT_FIELDS),
    )
    bloom_filter = selected.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return rows.join(
        broadcast(bloom_filter),
        (word_index == col(word_col)) & (mask.bitwiseAND(col(bits_col)) == mask),
        how,
    )


def _bit_mask(id_hash: Column, bit_offset: int) -> Column:
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        shiftright(id_hash, bit_offset).bitwiseAND(63).cast("int"),
    )
