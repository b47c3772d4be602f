"""Test Bloom-filtered joins against regular Spark joins."""

import pytest
from pyspark.sql.functions import col

from hitloom.llm import selective_join
from hitloom.llm.selective_join import join_selected
from hitloom.operators import skew
from tests.builders import values
from tests.llm.builders import frame


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
@pytest.mark.parametrize("filter_words", [1, 1024])
def test_matches_regular_join_regardless_of_bloom_filter_saturation(
    spark, no_broadcast, monkeypatch, how, filter_words
):
    monkeypatch.setattr(selective_join, "FILTER_WORDS", filter_words)
    ids = [None, -(2**63), 2**63 - 1, 7, 7, *range(-300, 300)]
    left_df = frame(
        spark, "_bits string, doc_id long", [("mine", doc_id) for doc_id in ids]
    )
    selected = frame(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in [None, 2**63 - 1, 7, 7, *range(0, 900, 9)]],
    )
    for right_df in (selected, selected.limit(0)):
        assert values(join_selected(left_df, right_df, how)) == values(
            left_df.join(right_df, "doc_id", how)
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(selective_join, "FILTER_WORDS", 1024)
    df = spark.range(200_000).toDF("doc_id")
    filtered = selective_join._apply_bloom_filter(
        df, df.filter(col("doc_id") < 10_000), "semi"
    )
    assert filtered.filter("doc_id < 10000").count() == 10_000
    assert filtered.filter("doc_id >= 10000").count() < 0.07 * 190_000


def test_outer_join_raises_value_error(spark):
    df = spark.range(1).toDF("doc_id")
    with pytest.raises(ValueError, match="left"):
        join_selected(df, df, "left")
