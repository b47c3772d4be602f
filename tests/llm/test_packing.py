"""Test sum-of-squares bin packing against its definition, and packed sequences against the source tokens."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hitloom.llm import bpe, packing, queries, recipes
from tests.builders import values
from tests.llm.builders import frame, read_table_rows

ENCODED_SCHEMA = "doc_id long, ids binary"


def pack_token_ids(ids):
    return np.array(list(ids), "<u4").tobytes()


def validate_and_count_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    placements = values(pieces, "sequence_id", "offset", "length")
    sequences = [
        list(zip(*rows))[1:]
        for _, rows in groupby(placements, lambda placement: placement[0])
    ]
    for offsets, lengths in sequences:
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    def sum_squared_gap_counts(gaps, sequence_id, length):
        updated_gaps = gaps | {sequence_id: gaps[sequence_id] - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    lengths = random.Random(0).choices(range(1, 21), k=400)
    gaps = {}
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20)
    ):
        candidates = [
            (sum_squared_gap_counts(gaps, candidate_id, length), gap)
            for candidate_id, gap in gaps.items()
            if gap >= length
        ]
        assert (
            (sum_squared_gap_counts(gaps, sequence_id, length), gaps[sequence_id])
            == min(candidates)
            if candidates
            else sequence_id not in gaps
        )
        assert offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length


def test_packs_entire_dataset_with_low_padding_overhead(spark, data_dir):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path("byte_bpe_50k.json"))
    expected = []
    doc_rows = read_table_rows(data_dir, "documents")
    for row, encoding in zip(
        doc_rows,
        tokenizer.encode_batch_fast(
            [row["text"] or "" for row in doc_rows], False, False
        ),
    ):
        ids = [*encoding.ids, 2]
        ends = range(len(ids), 0, -1024)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(pack_token_ids(ids[start:end])),
                )
            )
    pieces = queries.packed_pieces(spark, data_dir)
    assert values(pieces, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        expected
    )
    assert (
        validate_and_count_sequences(pieces, 1024)
        <= 1.01 * sum(row[3] for row in expected) / 1024
    )


def test_multi_shard_packing_preserves_all_tokens_of_edge_case_rows(spark):
    rows = [(i, pack_token_ids(range(10, 10 + i))) for i in range(40)]
    rows += [(5, pack_token_ids(range(10, 15))), (None, None)]
    conflicting_cols = dict.fromkeys(["sequence_id", "offset"], lit("mine"))
    pieces = packing.split_into_pieces(
        frame(spark, ENCODED_SCHEMA, rows).withColumn("length", lit(0)), 8, 2
    )
    packed = packing.pack_pieces(
        pieces.withColumns(conflicting_cols), 8, shard_pieces=30
    )
    assert values(packed.filter("doc_id IN (7, 8)"), "doc_id", "start", "length") == [
        (7, 0, 8),
        (8, 0, 1),
        (8, 1, 8),
    ]
    sequences = dict(values(packing.assemble_sequences(packed), "sequence_id", "ids"))
    assert len(sequences) == validate_and_count_sequences(packed, 8)
    assert sum(map(len, sequences.values())) == sum(
        len(ids or b"") + 4 for _, ids in rows
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_null_doc_ids_are_distributed_across_shards(spark):
    null_id_docs = spark.range(20_000).selectExpr(
        "bigint(NULL) AS doc_id", "concat('number ', id) AS text"
    )
    packed = recipes.pack_documents(null_id_docs, keep_ids=False)
    shard_sizes = Counter(
        sequence_id >> 32 for sequence_id in values(packed, "sequence_id")
    )
    assert shard_sizes.total() == 20_000 and max(shard_sizes.values()) < 8192


def test_splits_long_document_without_truncation(spark):
    pieces = packing.split_into_pieces(
        frame(spark, ENCODED_SCHEMA, [(0, pack_token_ids(range(1_000_000)))]), 1024, 2
    )
    assert b"".join(ids for _, ids in values(pieces, "piece", "ids")) == pack_token_ids(
        [*range(1_000_000), 2]
    )


def test_invalid_lengths_get_null_offsets_and_empty_input_returns_no_rows(spark):
    pieces = frame(
        spark,
        "doc_id long, piece int, length long",
        [(0, 0, None), (1, 0, 9), (2, 0, 0), (3, None, 8)],
    )
    assert values(packing.pack_pieces(pieces, 8), "doc_id", "offset") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 0),
    ]
    assert (
        values(
            packing.pack_pieces(
                packing.split_into_pieces(frame(spark, ENCODED_SCHEMA, []), 8, 2), 8
            )
        )
        == []
    )
