"""Test closed syncmers against their definition, and position-based fingerprint matching."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hitloom.llm import syncmers
from tests.builders import values
from tests.llm.builders import documents, frame, random_text


@settings(deadline=None)
@given(
    st.text("abé😀\0", min_size=20, max_size=80), st.integers(1, 5), st.integers(1, 6)
)
def test_closed_syncmers_are_kmers_with_min_smer_at_either_end(text, s, max_offset):
    def hash_substring(substring):
        return syncmers.rolling_hashes(
            np.array([ord(char) + 1 for char in substring], np.uint32), len(substring)
        )[0]

    k, expected = s + max_offset, []
    for start in range(len(text) - k + 1):
        smer_hashes = [
            hash_substring(text[pos : pos + s])
            for pos in range(start, start + max_offset + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            expected.append((start, hash_substring(text[start : start + k])))
    positions, hashes = syncmers.closed_syncmers(text, k, s)
    assert list(zip(positions, hashes)) == expected
    assert np.diff(positions, prepend=-1).max() <= max_offset


def test_similarity_measures_text_overlap_regardless_of_position(spark):
    first, second, third = (random_text(1500, seed) for seed in range(3))
    long_text = random_text(300_000, 3)
    cases = [
        (first, first, 1),
        (first, second, 0),
        (first + second, third + first, 1 / 3),
        (first + second, second + first, 1),
        (long_text, long_text[: len(long_text) * 3 // 4], 3 / 4),
        ("a" * 100_000, "a" * 50_000, 1 / 2),
        ("short", "short", 1),
        ("short", "shirt", 0),
        (None, "", 1),
        ("", first, 0),
    ]
    pairs = frame(
        spark,
        "n long, one string, other string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    result = pairs.select(
        "n",
        syncmers.fingerprint_similarity(
            syncmers.fingerprint("one"), syncmers.fingerprint("other")
        ),
    )
    assert [similarity for _, similarity in values(result)] == pytest.approx(
        [case[2] for case in cases], abs=0.02
    )
    compared = syncmers.compare_texts(pairs.withColumnRenamed("one", "text"), ["other"])
    assert values(compared, "n", "near_other") == values(result)


def test_shared_passage_is_located_in_both_texts(spark):
    passage = random_text(100, 0)
    texts = (
        "é" + random_text(80, 1)[:299] + passage,
        random_text(20, 2)[:70] + passage + "!",
    )
    pair = frame(spark, "one string, other string", [texts])
    result = pair.select(
        syncmers.find_shared_passages(
            syncmers.fingerprint("one"), syncmers.fingerprint("other")
        )
    )
    ((start, other_start, last_pos, _),) = result.first()[0]
    assert start - other_start == 230
    assert (
        300 <= start < 300 + syncmers.K
        and 300 + len(passage) - last_pos < 2 * syncmers.K
    )


def test_fingerprints_handle_null_empty_and_short_texts(spark):
    corpus = documents(spark, [None, "", "x", "x", "y"]).withColumn(
        "fingerprint", lit(7)
    )
    result = syncmers.with_fingerprints(corpus)
    fingerprints = [value for _, value in values(result, "doc_id", "fingerprint")]
    assert result.columns == corpus.columns
    assert (
        fingerprints[:2] == ["", ""]
        and "" != fingerprints[2] == fingerprints[3] != fingerprints[4]
    )
    assert values(syncmers.with_fingerprints(documents(spark, []))) == []
