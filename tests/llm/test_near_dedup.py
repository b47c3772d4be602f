"""Test HyperMinHash sketches, and check near-duplicate clusters against an all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hitloom.llm import hyperminhash, near_dedup, queries, queries_sql
from hitloom.llm.dataset import read_table
from hitloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hitloom.llm.tile_matching import TileMatcher
from hitloom.operators import skew
from tests.builders import values
from tests.llm.builders import (
    documents,
    frame,
    random_text,
    run_duckdb_sql,
    random_words,
)


def sketch_of(hashes):
    return hyperminhash.sketch(np.sort(hashes))


def test_register_stores_leading_zeros_and_mantissa_of_bucket_minimum():
    min_hash = 3 << 56 | 0b0001_1010000001 << 42
    registers = sketch_of(np.array([min_hash, min_hash + (1 << 50)], np.uint64))
    assert registers[3] == 3 << 10 | 0b1010000001
    assert set(np.delete(registers, 3)) == {registers[3] | hyperminhash.BORROWED}


@pytest.mark.parametrize("size", [20, 300, 20_000])
@pytest.mark.parametrize("shared", [0, 0.5, 0.9])
def test_jaccard_estimate_is_unbiased_for_small_and_large_sets(size, shared):
    rng = np.random.default_rng(size)
    n_shared = int(size * shared)
    estimates = []
    for _ in range(100):
        hashes = rng.integers(0, 2**64, 2 * size - n_shared, np.uint64)
        other_sketch = sketch_of(hashes[-size:])[None]
        estimates += list(
            hyperminhash.estimate_jaccard(
                sketch_of(hashes[:size]), size, other_sketch, np.array([size])
            )
        )
    assert np.mean(estimates) == pytest.approx(
        n_shared / (2 * size - n_shared), abs=0.01
    )


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    rng = np.random.default_rng(0)
    small_set_sketches, large_set_sketches = (
        list(map(sketch_of, rng.integers(0, 2**64, (200, size), np.uint64)))
        for size in (3000, 9000)
    )
    observed = np.mean(
        [
            (np.array(large_set_sketches) == registers).sum(axis=1)
            for registers in small_set_sketches
        ]
    )
    assert hyperminhash.expected_collisions(3000, np.array([9000]))[0] == pytest.approx(
        observed, rel=0.1
    )


def test_dataset_clusters_match_reference_sql(spark, data_dir):
    expected = run_duckdb_sql(
        queries_sql.NEAR_DUPLICATE_CLASSES, read_table(spark, data_dir, "documents")
    )
    assert values(queries.near_duplicate_classes(spark, data_dir)) == expected
    assert sum(not is_kept for *_, is_kept in expected) > 50


def test_edge_case_clusters_match_all_pairs_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = random.Random(1)
    base_words = random_words(100, 1)
    chain_words = random_words(400, 2)
    threshold_words = random_words(22, 3)
    # Variants near the similarity threshold, so many members match each other but not their group's leader.
    variants = []
    for i in range(150):
        edit_positions = rng.sample(range(0, 100, 7), rng.randint(2, 5))
        variants.append(
            " ".join(
                f"x{pos}{i % 2}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    # Texts with a long common prefix, whose unique suffixes determine whether they match.
    variants += [
        f"{random_text(80, 7)} {random_text(rng.randint(5, 25), 100 + i)}"
        for i in range(120)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)
    ]
    threshold_texts = [
        " ".join(threshold_words),
        " ".join(threshold_words[:19]),
        " ".join(threshold_words[4:]),
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "É a",
        "é a",
        "a a a",
        "a a a a",
        "a a",
        "a\xa0a",
    ]
    texts = [
        *variants,
        *chain_texts,
        *threshold_texts,
        *edge_cases,
        *[random_text(30, 4)] * 100,
    ]
    texts += [
        random_text(200_000, 5),
        random_text(190_000, 5),
        random_text(100_000, 5) + " " + random_text(100_000, 6),
    ]
    rng.shuffle(texts)
    corpus = documents(spark, texts)
    clusters = cluster_near_duplicates(
        corpus, SimilarityConfig(3, 0.85), block_weight=12_000
    )
    assert values(clusters) == run_duckdb_sql(
        queries_sql.NEAR_DUPLICATE_CLASSES, corpus
    )


@pytest.mark.parametrize(
    "broadcast_bytes, id_type", [(skew.BROADCAST_BYTES, "long"), (0, "int")]
)
def test_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes, id_type
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    text = random_text(200, 0)
    other_text = random_text(200, 1)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (9, other_text),
        (9, other_text),
        (1, None),
        (2, None),
        (4, ""),
        (None, text),
    ]
    conflicting_cols = dict.fromkeys(
        ["kept", "component", "bucket", "digest", "_salt"], lit("mine")
    )
    corpus = frame(spark, f"doc_id {id_type}, text string", rows).withColumns(
        conflicting_cols
    )
    corpus = corpus.select(*conflicting_cols, "text", "doc_id")
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    assert values(deduplicated, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 3, 4, 9)
    ]


def test_identical_rows_are_deduplicated_before_tile_matching(spark, monkeypatch):
    original_likely_pairs = TileMatcher._likely_pairs

    def likely_pairs_with_size_check(matcher, tile, *arrays):
        if len(tile) > 2:
            raise MemoryError(f"a tile has {len(tile)} rows")
        return original_likely_pairs(matcher, tile, *arrays)

    monkeypatch.setattr(
        near_dedup,
        "TileMatcher",
        type("Strict", (TileMatcher,), {"_likely_pairs": likely_pairs_with_size_check}),
    )
    text = random_text(200, 0)
    corpus = frame(
        spark, "doc_id long, text string", [(1, f"{text} more"), *[(2, text)] * 500]
    )
    assert values(cluster_near_duplicates(corpus), "doc_id", "component_id") == [
        (1, 1),
        *[(2, 1)] * 500,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert values(cluster_near_duplicates(documents(spark, []))) == []
