"""Test the corpus pipeline, where each stage consumes the output of the previous stage."""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from hitloom.llm import bpe
from hitloom.llm.dataset import read_table
from hitloom.workspace import materialize
from tests.builders import values
from tests.llm.builders import frame, read_table_rows


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, data_dir, tmp_path
):
    corpus_pipeline.run_and_save_stages(spark, data_dir, str(tmp_path))
    *tables, pieces = (
        pq.read_table(tmp_path / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    )
    original = read_table_rows(data_dir, "documents")
    assert all(
        list(row) == list(original[0]) and row["n_chars"] == len(row["text"])
        for rows in tables
        for row in rows
    )
    filtered, cleaned, deduplicated, pseudonymized = (
        {row["doc_id"]: row["text"] for row in rows} for rows in tables
    )

    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        ids = [
            row["doc_id"]
            for row in read_table_rows(data_dir, "labels")
            if row["quality"] == quality
        ]
        assert sum(
            (doc_id in filtered) == quality for doc_id in ids
        ) >= min_recall * len(ids)
    assert (
        set(filtered)
        >= set(cleaned)
        > set(deduplicated)
        == set(pseudonymized)
        == {row["doc_id"] for row in pieces}
    )
    assert len(cleaned) > 0.98 * len(filtered) and any(
        len(text) < len(filtered[doc_id]) for doc_id, text in cleaned.items()
    )
    assert len(set(deduplicated.values())) == len(deduplicated) > 0.8 * len(cleaned)
    assert (
        0
        < sum(text != deduplicated[doc_id] for doc_id, text in pseudonymized.items())
        < len(pseudonymized) / 4
    )

    tokenizer = Tokenizer.from_file(bpe.vocabulary_path("byte_bpe_50k.json"))
    for doc_id, doc_pieces in groupby(
        sorted(pieces, key=itemgetter("doc_id", "piece")), itemgetter("doc_id")
    ):
        *ids, eos_id = np.frombuffer(
            b"".join(piece["ids"] for piece in doc_pieces), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids, skip_special_tokens=False), eos_id) == (
            pseudonymized[doc_id],
            2,
        )


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(spark, data_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 1
    }
    texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    rows = [(1, None, None, None), (2, "", "a", 0), (3, "\n".join(texts), None, None)]
    rows += [(4, max(texts, key=len), "a", 1)] * 2
    conflicting_cols = dict.fromkeys(
        ["score", "rest", "n_dropped_lines", "kept", "pseudonyms", "ids", "offset"],
        lit("mine"),
    )
    docs = frame(
        spark,
        "doc_id long, text string, source string, n_chars long",
        [*rows, (None, "No id.", "a", 6)],
    )
    docs = materialize(docs.withColumns(conflicting_cols))
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    for result in results[:-1]:
        assert result.dtypes == docs.dtypes and set(
            values(result, *conflicting_cols)
        ) == {("mine",) * len(conflicting_cols)}
    assert values(results[0], "doc_id")[-3:] == [3, 4, 4]
    assert (
        values(results[1], "doc_id")
        == values(results[3], "doc_id")
        == [None, 1, 2, 3, 4, 4]
    )
    assert values(results[2], "doc_id") == [None, 1, 2, 3, 4]
    assert values(results[4].filter("piece = 0"), "doc_id") == [None, 1, 2, 3, 4, 4]


def test_empty_dataset_returns_no_pieces(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []
