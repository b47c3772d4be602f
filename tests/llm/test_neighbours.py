"""Test cross-polytope LSH, and check nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hitloom.llm import queries
from hitloom.llm.cross_polytope import CrossPolytopeHash, hadamard
from hitloom.llm.neighbours import exact_neighbours, nearest_neighbours
from tests.builders import values
from tests.llm.builders import frame, read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = (points * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(rows)


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("dimension", [1, 5, 16])
def test_probes_start_at_primary_bucket_and_visit_every_bucket_once(dimension):
    hasher = CrossPolytopeHash(dimension, bits=7, tables=3)
    points = np.random.default_rng(0).normal(size=(50, dimension))
    all_probes = hasher.probes(points, 128)
    assert np.array_equal(all_probes[:, :, :1], hasher.probes(points * 2.0**600, 1))
    assert all(sorted(row.ravel()) == list(range(3 * 128)) for row in all_probes)


def test_similar_vectors_collide_more_often_than_random_vectors():
    rng = np.random.default_rng(0)
    hasher = CrossPolytopeHash(64, bits=10, tables=4)
    points, noise = rng.normal(size=(2, 500, 64))
    assert (
        np.mean(hasher.probes(points, 1) == hasher.probes(points + noise / 5, 1)) > 0.4
    )
    assert np.mean(hasher.probes(points, 1) == hasher.probes(noise, 1)) < 0.01


def test_recall_on_the_dataset(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = values(queries.embedding_neighbours(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert recall(actual, expected) >= 0.9


def test_recall_with_varying_norms_and_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1200, 12)) * rng.lognormal(0, 0.5, (1200, 1))
    points[::3] = points[0]
    points[1::6] = points[1] + rng.normal(0, 1e-3, (200, 12))
    vectors = dict(enumerate(points.tolist()))
    df = frame(spark, VECTORS_SCHEMA, vectors.items())
    expected = brute_force_neighbours(vectors, range(0, 1200, 7), 10)
    query_df = df.filter("vec_id % 7 = 0")
    assert (
        recall(
            values(nearest_neighbours(df, query_df, 10, tables=4, tile_rows=50)),
            expected,
        )
        >= 0.9
    )
    assert values(exact_neighbours(df, query_df, 10, tile_rows=100)) == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [-2.0, 0.0], 4: [0.0, 1.0]}
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    rows = [
        (1, [1.0]),
        *list(valid_vectors.items())[1:],
        (2, valid_vectors[2]),
        (None, [1.0, 1.0]),
        *invalid_rows,
    ]
    df = frame(spark, VECTORS_SCHEMA, rows).withColumns(
        dict.fromkeys(["score", "bucket", "is_query"], lit("mine"))
    )
    assert values(nearest_neighbours(df, df, 20)) == brute_force_neighbours(
        valid_vectors, valid_vectors, 20
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = frame(spark, VECTORS_SCHEMA, rows)
    assert values(nearest_neighbours(df, df, 3)) == []
