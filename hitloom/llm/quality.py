"""Quality classifier: train a byte-level CNN on a bounded sample and score each document's full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from hitloom.functions.columns import alias_columns
from hitloom.llm.batches import limit_arrow_batch_size, text_or_empty
from hitloom.llm.byte_cnn import CHUNK_BYTES, ByteCnn, split_into_chunks, train
from hitloom.session import persisted

THRESHOLD = 0.7


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 2000,
    max_chunks: int = 32,
    steps: int = 600,
    seed: int = 0,
) -> ByteCnn:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``documents.text``, joined on ``doc_id``.

    Samples up to ``max_per_label`` documents per label by ID hash, then up to ``max_chunks`` evenly spaced
    chunks per document, for at most 16 MB by default. The trained weights are deterministic and do not
    depend on input partitioning.

    Null labels, conflicting labels and labels with no matching document are ignored. Duplicate rows count
    once. With fewer than two classes, the model scores every text with the smoothed class prior.
    """
    limit_arrow_batch_size(documents.sparkSession)
    valid_labels = labels.select("doc_id", *alias_columns(label="int(quality)")).filter(
        "label IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*alias_columns(label=F.min("label"), highest=F.max("label")))
        .filter("label = highest")
    )
    with persisted(
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi").drop("highest")
    ) as matched_labels:
        n_total, n_positive = matched_labels.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        sort_keys = (xxhash64("doc_id", lit(seed)), "doc_id")
        negatives, positives = (
            matched_labels.filter(col("label") == label)
            .orderBy(*sort_keys)
            .limit(max_per_label)
            for label in (0, 1)
        )

        @arrow_udf("binary")
        def sample_chunks(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _sample_evenly(
                        split_into_chunks(text.as_py()), max_chunks
                    ).tobytes()
                    for text in texts
                ],
                pa.binary(),
            )

        sampled = documents.select("doc_id", "text").join(
            broadcast(negatives.union(positives)), "doc_id"
        )
        sampled = sampled.select(
            "doc_id",
            "label",
            sample_chunks(text_or_empty("text").cast("binary")).alias("chunks"),
        )
        training_rows = (
            sampled.groupBy("doc_id", "label").agg(F.min("chunks")).collect()
        )

    chunks_by_label = ([], [])
    for _, label, chunks in sorted(training_rows):
        chunks_by_label[label].append(
            np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        )
    return train(chunks_by_label, (n_positive + 1) / (n_total + 2), steps, seed)


def with_quality_score(documents: DataFrame, model: ByteCnn) -> DataFrame:
    """Add or overwrite a ``score`` column with a quality score from 0 to 1 for each document's full ``text``.

    The score depends only on the text, so duplicate rows get the same score. Null text is treated as empty.
    Other columns pass through, and empty input gives empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("score", _score_text(model))


def drop_low_quality(
    documents: DataFrame, model: ByteCnn, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(_score_text(model) >= threshold)


def _score_text(model: ByteCnn) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    return quality_score(text_or_empty("text").cast("binary"))


def _sample_evenly(chunks: np.ndarray, max_chunks: int) -> np.ndarray:
    return chunks[
        np.linspace(0, len(chunks) - 1, min(max_chunks, len(chunks)))
        .round()
        .astype(int)
    ]
