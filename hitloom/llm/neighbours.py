"""Approximate nearest neighbour search by inner product, using cross-polytope LSH with exact reranking.

Each vector is hashed to one bucket per table, and each query is replicated to the buckets it probes. Pairs
in a bucket are scored with one matrix product, and each task emits only the top candidates per query. Skewed
buckets are split into tiles, which bounds task size without skipping any candidate.

The number of buckets per table scales with the row count. The probe count is tuned on each run against the
exact neighbours of a bounded sample of the queries.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from hitloom.functions.columns import alias_columns
from hitloom.llm.batches import limit_arrow_batch_size
from hitloom.llm.cross_polytope import CrossPolytopeHash, polytope_bits
from hitloom.operators.skew import join_lookup
from hitloom.workspace import materialize, temporary_folder

log = logging.getLogger(__name__)

TILE_ROWS = 2048
_VECTORS_PER_BATCH = 512


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 12,
    bucket_rows: int = 512,
    sample_queries: int = 200,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision, ties go to the smaller id, and a query never matches its own id. Buckets hold
    up to about ``bucket_rows`` rows. The probe count is tuned so that ``sample_queries`` sampled queries reach
    ``recall`` against brute force. Queries with fewer than ``k`` candidates fall back to brute force.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or have a null or non-finite
    component. Shorter vectors are zero-padded, duplicate rows count once, and empty input produces empty output.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    with temporary_folder(vectors.sparkSession, "neighbours") as folder:
        rows = materialize(_union_search_inputs(vectors, queries, k), f"{folder}/rows")
        candidate_rows = rows.filter("NOT is_query")
        query_rows = rows.filter("is_query")
        n_candidates, n_queries, dimension = _collect_input_stats(rows)
        if not n_candidates or not n_queries:
            return materialize(
                _brute_force_search(rows, n_candidates, n_queries, k, tile_rows)
            )

        bits = max(
            polytope_bits(dimension), math.ceil(math.log2(n_candidates / bucket_rows))
        )
        hasher = CrossPolytopeHash(dimension, bits, tables)
        query_sample = query_rows.orderBy(xxhash64("vec_id"), "vec_id").limit(
            sample_queries
        )
        ground_truth = _brute_force_search(
            candidate_rows.union(query_sample),
            n_candidates,
            sample_queries,
            k,
            tile_rows,
        )
        n_probes = _tune_probe_count(
            hasher,
            query_sample,
            candidate_rows.join(broadcast(ground_truth), "vec_id"),
            recall,
        )

        hashed = candidate_rows.withColumn("buckets", _hash_to_buckets(hasher, 1))
        hashed = hashed.union(
            query_rows.withColumn("buckets", _hash_to_buckets(hasher, n_probes))
        )
        entries = (
            materialize(hashed, f"{folder}/hashed")
            .withColumn("bucket", explode("buckets"))
            .drop("buckets")
        )
        results = materialize(
            _rerank(_with_block_counts(entries, tile_rows, f"{folder}/crowded"), k),
            f"{folder}/found",
        )

        complete_query_ids = results.filter(col("rank") == k).select("query_id")
        incomplete_queries = materialize(
            query_rows.join(complete_query_ids.toDF("vec_id"), "vec_id", "anti"),
            f"{folder}/short",
        )
        if n_incomplete := incomplete_queries.count():
            fallback_results = _brute_force_search(
                candidate_rows.union(incomplete_queries),
                n_candidates,
                n_incomplete,
                k,
                tile_rows,
            )
            results = results.join(complete_query_ids, "query_id", "semi").union(
                fallback_results
            )
        return materialize(results)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find exact neighbours by tiled brute-force search. Equivalent to :func:`nearest_neighbours` at full recall."""
    rows = _union_search_inputs(vectors, queries, k)
    n_candidates, n_queries, _ = _collect_input_stats(rows)
    return _brute_force_search(rows, n_candidates, n_queries, k, tile_rows)


def _filter_valid_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return rows.filter(is_valid).select(
        *alias_columns(
            vec_id="bigint(vec_id)", embedding="embedding", is_query=lit(is_query)
        )
    )


def _union_search_inputs(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union candidates and queries. Among identical candidates, only the ``k + 1`` smallest ids can rank, so drop the rest."""
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = (
        _filter_valid_vectors(vectors, is_query=False)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    return candidates.distinct().union(
        _filter_valid_vectors(queries, is_query=True).distinct()
    )


def _collect_input_stats(rows: DataFrame) -> tuple[int, int, int | None]:
    """Return the candidate count, query count and maximum embedding dimension."""
    return rows.agg(
        count_if(~col("is_query")), count_if("is_query"), F.max(size("embedding"))
    ).first()


def _tune_probe_count(
    hasher: CrossPolytopeHash,
    query_sample: DataFrame,
    neighbours: DataFrame,
    recall: float,
) -> int:
    """Return the minimum number of probes per table that achieves ``recall`` on the sampled queries."""
    queries = query_sample.toArrow()
    ground_truth = neighbours.select("query_id", "embedding").toArrow()
    if not len(ground_truth):
        return 1
    neighbour_buckets = hasher.probes(
        _to_padded_matrix(ground_truth["embedding"].combine_chunks(), hasher.dimension),
        1,
    )[:, :, 0]
    buckets_by_query = [
        neighbour_buckets[ground_truth["query_id"].to_numpy() == query_id]
        for query_id in queries["vec_id"].to_pylist()
    ]
    query_matrix = _to_padded_matrix(
        queries["embedding"].combine_chunks(), hasher.dimension
    )
    max_probes = 32
    while True:
        probes_needed = []
        for probed_buckets, target_buckets in zip(
            hasher.probes(query_matrix, max_probes), buckets_by_query
        ):
            hits = (probed_buckets == target_buckets[:, :, None]).any(axis=1)
            probes_needed += np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, max_probes + 1
            ).tolist()
        n_probes = int(np.quantile(probes_needed, recall, method="inverted_cdf"))
        if n_probes <= max_probes:
            achieved_recall = np.mean(np.array(probes_needed) <= n_probes)
            log.info(
                "%d probes of %d buckets per table give a recall of %.3f",
                n_probes,
                1 << hasher.bits,
                achieved_recall,
            )
            return n_probes
        max_probes *= 2


def _hash_to_buckets(hasher: CrossPolytopeHash, n_probes: int) -> Column:
    @arrow_udf("array<long>")
    def cross_polytope_buckets(embeddings: pa.Array) -> pa.Array:
        batches = np.array_split(
            _to_padded_matrix(embeddings, hasher.dimension),
            len(embeddings) // _VECTORS_PER_BATCH + 1,
        )
        buckets = [
            probed_buckets.ravel()
            for batch in batches
            for probed_buckets in hasher.probes(batch, n_probes)
        ]
        return pa.array(buckets, pa.list_(pa.int64()))

    return cross_polytope_buckets("embedding")


def _with_block_counts(entries: DataFrame, tile_rows: int, path: str) -> DataFrame:
    """Add the number of candidate blocks and query blocks that each entry's bucket is split into."""
    row_counts = {
        "blocks": count_if(~col("is_query")),
        "query_blocks": count_if("is_query"),
    }
    block_counts = entries.groupBy("bucket").agg(
        *(ceil(n_rows / tile_rows).alias(name) for name, n_rows in row_counts.items())
    )
    skewed_buckets = materialize(
        block_counts.filter("blocks > 1 OR query_blocks > 1"), path
    )
    with_counts = join_lookup(entries, skewed_buckets, ["bucket"], ["vec_id"])
    return with_counts.withColumns(
        {name: greatest(name, lit(1)) for name in row_counts}
    )


def _brute_force_search(
    rows: DataFrame, n_candidates: int, n_queries: int, k: int, tile_rows: int
) -> DataFrame:
    single_bucket = {
        "bucket": 0,
        "blocks": n_candidates // tile_rows + 1,
        "query_blocks": n_queries // tile_rows + 1,
    }
    return _rerank(
        rows.withColumns(
            {name: lit(value).cast("long") for name, value in single_bucket.items()}
        ),
        k,
    )


def _rerank(entries: DataFrame, k: int) -> DataFrame:
    """Score every query block against every candidate block in its bucket, and keep the top ``k`` per query."""

    def assign_blocks(block_count_col: str, is_partitioned: Column) -> Column:
        hashed_block = array(pmod(xxhash64("vec_id"), col(block_count_col)))
        return explode(
            when(is_partitioned, hashed_block).otherwise(
                sequence(lit(0), col(block_count_col) - 1)
            )
        )

    tiles = entries.withColumn("block", assign_blocks("blocks", ~col("is_query")))
    tiles = tiles.withColumn(
        "query_block", assign_blocks("query_blocks", col("is_query"))
    ).drop("blocks", "query_blocks")
    scored = tiles.groupBy("bucket", "block", "query_block").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k), "query_id long, vec_id long, score double"
    )
    # A pair found in several tables has the same score each time, so its duplicates share one dense rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scored.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    matrix = _to_padded_matrix(tile["embedding"].combine_chunks())
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    queries = matrix[is_query]
    candidates = matrix[~is_query]
    query_ids = ids[is_query]
    ids = ids[~is_query]
    pair_mask = query_ids[:, None] != ids
    if len(ids) > k:
        approx_scores = np.where(pair_mask, queries @ candidates.T, -np.inf)
        tolerance = (
            4
            * matrix.shape[1]
            * np.finfo(float).eps
            * np.abs(queries)
            @ np.abs(candidates).max(axis=0)
        )
        pair_mask &= ~(
            approx_scores
            < (np.partition(approx_scores, -k)[:, -k] - tolerance)[:, None]
        )
    rows, columns = pair_mask.nonzero()
    # Matrix product rounding varies between tiles, so recompute the scores with a fixed summation order.
    scores = np.zeros(len(rows))
    for query_axis, candidate_axis in zip(queries.T.copy(), candidates.T.copy()):
        scores += query_axis[rows] * candidate_axis[columns]
    return pa.table(
        {"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores}
    )


def _to_padded_matrix(embeddings: pa.Array, dimension: int | None = None) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), dimension or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix
