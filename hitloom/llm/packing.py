"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al.).

The algorithm counts open sequences by gap (remaining capacity) and places each piece so as to minimize the sum
of the squared counts. This favours exact fits and keeps a variety of gap sizes available for later pieces.
Since all pieces are known up front, they are placed longest first, and a sequence is opened only if none has room.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    concat,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from hitloom.functions.columns import floor_div, alias_columns
from hitloom.llm.bpe import ID_BYTES

_SHARD_SHIFT = 32


def split_into_pieces(documents: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's packed ``ids`` and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Only a document's first piece can be partial. Null or empty ``ids`` yield one piece containing just ``end_id``.
    Rows are split independently, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ids = concat(coalesce("ids", lit(b"")), lit(end_id.to_bytes(ID_BYTES, "little")))
    n_tokens = floor_div(F.length("ids"), ID_BYTES)
    end_offsets = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))

    def build_piece(end: Column, index: Column) -> Column:
        length = least(end, lit(capacity))
        piece_ids = substring(
            "ids",
            ((end - length) * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        )
        return struct(
            *alias_columns(
                piece=index, start=end - length, length=length, ids=piece_ids
            )
        )

    return documents.select("doc_id", ids.alias("ids")).select(
        "doc_id", inline(transform(end_offsets, build_piece))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    expected_pieces: int | None = None,
    shard_pieces: int = 8192,
    identity: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Pieces are hash-partitioned on the ``identity`` columns into shards of about ``shard_pieces`` rows, which
    are packed independently. The same columns break ties in length, and duplicate rows are each packed.
    Other columns pass through, and empty input produces empty output. A piece whose ``length`` is null or
    outside 1 to ``capacity`` can't be packed and gets nulls in both columns.

    The pieces of a sequence are emitted by one task, together and in order. Pass an estimate as
    ``expected_pieces`` to skip the extra pass that counts them.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_shards = (
        pieces.count() if expected_pieces is None else expected_pieces
    ) // shard_pieces + 1
    base_sequence_id = shiftleft(pmod(xxhash64(*identity), lit(n_shards)), _SHARD_SHIFT)
    sharded = pieces.withColumns(
        {"sequence_id": base_sequence_id, "offset": lit(None).cast("long")}
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), *((name, "ascending") for name in identity)]
        )
        lengths = shard["length"].fill_null(0).to_numpy()
        fits = (lengths > 0) & (lengths <= capacity)
        sequence_ids, offsets = np.zeros((2, len(shard)), np.int64)
        sequence_ids[fits], offsets[fits] = pack_sum_of_squares(
            lengths[fits].tolist(), capacity
        )
        sequence_ids += shard["sequence_id"].to_numpy()
        packed = shard.drop_columns(["sequence_id", "offset"])
        packed = packed.append_column("sequence_id", pa.array(sequence_ids, mask=~fits))
        return packed.append_column("offset", pa.array(offsets, mask=~fits)).take(
            np.lexsort((offsets, sequence_ids))
        )

    return sharded.groupBy("sequence_id").applyInArrow(
        pack_shard, sharded.schema.toNullable()
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its packed ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        *alias_columns(ids=ids, doc_ids="parts.doc_id", offsets="parts.offset")
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in the given order and return their sequence ids and offsets. Ties go to the smallest gap."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    open_by_gap = [[] for _ in range(capacity + 1)]
    sequence_ids, offsets, n_sequences = [], [], 0
    for length in lengths:
        gaps = gap_counts[length:].nonzero()[0] + length
        if len(gaps):
            # Moving a sequence to a smaller gap changes the sum of squares by 2 * cost + 1.
            costs = gap_counts[gaps - length] - gap_counts[gaps] + (gaps > length) / 2
            gap = int(gaps[costs.argmin()])
            gap_counts[gap] -= 1
            sequence_id = open_by_gap[gap].pop()
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
        if gap > length:
            gap_counts[gap - length] += 1
            open_by_gap[gap - length].append(sequence_id)
    return sequence_ids, offsets
