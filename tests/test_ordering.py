"""Tests for block-partitioned, order-dependent operators, checked against sequential Python implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hitloom import schemas
from hitloom.operators import ordering
from hitloom.session import session_options
from tests.builders import table, values

SCHEMA = schemas.struct(series=schemas.LONG, place=schemas.LONG, amount=schemas.LONG)


def make_series_df(spark, rows):
    return table(spark, SCHEMA, (dict(zip(SCHEMA.names, row)) for row in rows))


@pytest.mark.parametrize("depth", [1, 4])
def test_lookback_spans_sparse_and_empty_blocks(spark, depth):
    rng, expected = random.Random(depth), []
    for series in (None, 1):
        positions = sorted({*range(40), *rng.sample(range(3000), 60)})
        amounts = [rng.randrange(1000) for _ in positions]
        expected += [
            (series, p, amounts[n], sum(amounts[max(n - depth, 0) : n + 1]))
            for n, p in enumerate(positions)
        ]
    rolling_sum_df = ordering.with_lookback(
        make_series_df(spark, expected),
        lambda window_spec: {
            "recent": F.sum("amount").over(window_spec.rowsBetween(-depth, 0))
        },
        depth=depth,
        order=["place"],
        blocks=[expr("place div 16"), expr("place div 128")],
        by=["series"],
    )
    assert values(rolling_sum_df) == expected


def test_running_max_propagates_across_range_partitions_and_duplicates(spark):
    rng = random.Random(3)
    rows = sorted(
        [(0, pos, pos + rng.randrange(300)) for pos in range(1, 2000, 2)]
        + [(0, 900, 5)] * 600
    )
    expected = [
        (*row, running_max)
        for row, running_max in zip(rows, accumulate((row[2] for row in rows), max))
    ]
    rng.shuffle(rows)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            values(
                ordering.with_running_max(
                    make_series_df(spark, rows), "amount", ["place"], "peak"
                )
            )
            == expected
        )


def test_latest_per_key_keeps_entire_row_and_allows_null_keys(spark):
    df = make_series_df(
        spark, [(1, 1, 10), (1, 2, None), (1, 2, None), (None, None, 7), (None, 0, 8)]
    )
    assert values(ordering.latest_per_key(df, ["series"], ["place"])) == [
        (None, 0, 8),
        (1, 2, None),
    ]
