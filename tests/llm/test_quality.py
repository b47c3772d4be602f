"""Test the byte-level CNN quality classifier: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hitloom.llm import byte_cnn, quality, queries, recipes
from hitloom.llm.dataset import read_table
from tests.builders import values
from tests.llm.builders import (
    documents,
    frame,
    random_text,
    read_table_rows,
    random_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return recipes.train_quality_model(spark, data_dir)


@pytest.mark.parametrize("length", [128, 129, 253, 254, 1000])
def test_chunks_cover_every_convolution_window(length):
    def extract_windows(text):
        return {
            text[start : start + byte_cnn.FILTER_WIDTH]
            for start in range(len(text) - byte_cnn.FILTER_WIDTH + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    assert set().union(
        *(
            extract_windows(chunk.tobytes())
            for chunk in byte_cnn.split_into_chunks(text)
        )
    ) == extract_windows(text)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: weights.shape for name, weights in vars(byte_cnn.init_model(rng)).items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    text = rng.bytes(300)
    gradients = byte_cnn.ByteCnn(**weights).gradients(
        byte_cnn.split_into_chunks(text)[None], np.array([1])
    )
    for name, shape in shapes.items():
        step = rng.normal(0, 1e-7, shape)
        perturbed_networks = [
            byte_cnn.ByteCnn(**weights | {name: weights[name] + delta})
            for delta in (step, -step)
        ]
        losses = [-np.log(network.probability(text)) for network in perturbed_networks]
        assert (gradients[name] * step).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-3
        )


def test_held_out_recall_meets_threshold_for_both_classes(spark, data_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    held_out = [
        label
        for label in read_table_rows(data_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    for class_label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean(
                [
                    scores[row["doc_id"]].predicted == class_label
                    for row in held_out
                    if row["quality"] == class_label
                ]
            )
            >= min_recall
        )


def test_weights_are_independent_of_held_out_labels_and_partitioning(
    spark, data_dir, tmp_path, model
):
    flipped = when(recipes.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, data_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retrained_model = recipes.train_quality_model(spark, str(tmp_path))
    assert all(
        np.array_equal(weights, getattr(retrained_model, name))
        for name, weights in vars(model).items()
    )


def test_scores_full_texts_and_edge_case_rows(spark, data_dir, model):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 1
    }
    clean_text = "\n".join(
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    )
    # The synthetic noise starts only after a long clean prefix.
    noisy_text = clean_text[:20_000] + "!! ".join(random_words(50_000, 0)).upper()
    corpus = documents(
        spark, [None, "", clean_text, clean_text, noisy_text]
    ).withColumn("score", lit("mine"))
    scores = [
        score
        for _, score in values(
            quality.with_quality_score(corpus, model), "doc_id", "score"
        )
    ]
    assert (
        0 <= scores[0] == scores[1] <= 1 and scores[4] < 0.7 <= scores[2] == scores[3]
    )
    filtered = quality.drop_low_quality(corpus.filter("doc_id > 1"), model)
    assert values(filtered, "doc_id", "score") == [(2, "mine"), (3, "mine")]
    assert values(quality.with_quality_score(documents(spark, []), model)) == []


def test_model_predicts_prior_when_a_class_is_missing(spark):
    corpus = documents(spark, [random_text(30, 0), None, random_text(30, 1), ""])
    labels = [(0, 1), (0, 1), (1, 1), (2, 0), (2, 1), (3, None), (99, 0), (None, 0)]
    single_class_model = quality.fit_quality_model(
        corpus.union(corpus), frame(spark, LABELS_SCHEMA, labels)
    )
    assert single_class_model.probability(b"anything") == pytest.approx(3 / 4)
    assert (
        quality.fit_quality_model(
            documents(spark, []), frame(spark, LABELS_SCHEMA, [])
        ).probability(b"")
        == 0.5
    )
