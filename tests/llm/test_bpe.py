"""Test BPE merging against a naive implementation, and encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hitloom.llm import bpe, queries
from hitloom.llm.merge_tree import MergeRules
from tests.builders import values
from tests.llm.builders import documents, frame, random_text, read_table_rows


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return bpe.vocabulary_path(request.param)


def round_trip_with_library(tokenizer_json, texts):
    """Return the packed token IDs and decoded text for each input, using the tokenizers library."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    return [
        (np.array(ids, "<u4").tobytes(), text) for ids, text in zip(encoded, decoded)
    ]


def round_trip_with_tree(tokenizer_json, texts):
    ids = bpe.Encoder(tokenizer_json).encode(pa.array(texts))
    return list(
        zip(ids.to_pylist(), bpe.Decoder(tokenizer_json).decode(ids).to_pylist())
    )


def make_edge_case_texts(count):
    fragments = [
        *"ab stre'dlmv  \n\n\t\r.,!1 9é×İΣςß中\u0301\xa0\u2028\x1c\x85<|>😀Жж\0",
        "'s",
        "'LL",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize("count", [5, 600])
def test_merges_leftmost_lowest_rank_pair_in_small_and_large_batches(count):
    rng, merges = random.Random(count), {}
    while len(merges) < 40:
        id_limit = 3 + len(merges) // 3
        merges.setdefault(
            (rng.randrange(id_limit), rng.randrange(id_limit)), 3 + len(merges)
        )
    # Shuffle the ranks so that a merge can create a pair with higher priority than all remaining pairs.
    ranked_pairs = rng.sample(list(merges), len(merges))
    words = [rng.choices(range(3), k=rng.randrange(40)) for _ in range(count)]
    rules = MergeRules(np.array([(*pair, merges[pair]) for pair in ranked_pairs]))
    tokens, lengths = rules.merge_words(
        np.array(sum(words, [])), np.array(list(map(len, words)))
    )
    for word in words:
        while candidates := [
            (ranked_pairs.index(pair), pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            word[pos : pos + 2] = [merges[ranked_pairs[rank]]]
    assert tokens.tolist() == sum(words, []) and lengths.tolist() == list(
        map(len, words)
    )


def test_edge_case_texts_match_tokenizers_library(vocabulary):
    tokenizer_json = Path(vocabulary).read_text(encoding="utf-8")
    texts = make_edge_case_texts(10_000) + [
        f"a{char}. {char}b\n{char}" for char in map(chr, range(0x600))
    ]
    assert round_trip_with_tree(tokenizer_json, texts) == round_trip_with_library(
        tokenizer_json, texts
    )


def test_alternative_pre_tokenizer_matches_tokenizers_library():
    spec = json.loads(
        Path(bpe.vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    assert round_trip_with_tree(
        json.dumps(spec), make_edge_case_texts(500)
    ) == round_trip_with_library(json.dumps(spec), make_edge_case_texts(500))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Encoder(json.dumps(spec | {"pre_tokenizer": None}))


def test_round_trip_handles_edge_case_rows_and_long_words(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 50_001,
        random_text(20_000, 0).replace(" ", ""),
        random_text(100_000, 1),
    ]
    corpus = documents(spark, texts).withColumns({"ids": lit(1), "decoded": lit(2)})
    result = bpe.with_decoded_text(bpe.with_token_ids(corpus, vocabulary), vocabulary)
    expected = round_trip_with_library(
        Path(vocabulary).read_text(encoding="utf-8"), [text or "" for text in texts]
    )
    assert result.columns == corpus.columns
    assert [row[1:] for row in values(result, "doc_id", "ids", "decoded")] == expected
    assert (
        values(bpe.with_round_trip(corpus.filter("doc_id < 5"), vocabulary))
        == values(result)[:5]
    )
    assert values(bpe.with_token_ids(documents(spark, []), vocabulary)) == []


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, vocabulary):
    id_lists = [
        [],
        [127],
        [60_000, 5, 60_000],
        *np.random.default_rng(0).integers(0, 50_300, (50, 9)).tolist(),
    ]
    packed = [
        (-1, None),
        *((i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(id_lists)),
    ]
    decoded = bpe.with_decoded_text(
        frame(spark, "n long, ids binary", packed), vocabulary
    )
    expected = Tokenizer.from_file(vocabulary).decode_batch(
        [[], *id_lists], skip_special_tokens=False
    )
    assert [text for _, text in values(decoded, "n", "decoded")] == expected


def test_dataset_token_digests_match_tokenizers_library(spark, data_dir):
    doc_rows = read_table_rows(data_dir, "documents")
    tokenizer_json = Path(bpe.vocabulary_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for row, (ids, text) in zip(
            doc_rows,
            round_trip_with_library(
                tokenizer_json, [row["text"] or "" for row in doc_rows]
            ),
        )
    ]
    assert values(queries.token_digests(spark, data_dir)) == sorted(expected)
