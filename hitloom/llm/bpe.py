"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Token ids and decoded texts match that library's output. Only its normalizer and pre-tokenizer are used;
merges are applied by :mod:`hitloom.llm.merge_tree`, once per distinct word in a batch.

A text's ids are packed into one binary value of little-endian uint32s. This matches the training shard
format (``numpy.frombuffer(ids, "<u4")``) and lets Spark count, slice and hash them without a Python UDF.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from tokenizers import Tokenizer

from hitloom.functions.columns import unique_column_name
from hitloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    text_or_empty,
)
from hitloom.llm.merge_tree import MergeRules

ID_BYTES = 4

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = [
    (
        chr(0x100 + _NON_PRINTABLE_BYTES.index(byte))
        if byte in _NON_PRINTABLE_BYTES
        else chr(byte)
    )
    for byte in range(256)
]

# Latin and Cyrillic letters: stable across Unicode versions, and normalization only changes their case.
_PLAIN_LETTERS = "".join(
    c
    for c in map(chr, [*range(0x250), *range(0x400, 0x482)])
    if c.isalpha() and c != "İ"
)
_OTHER, _LETTER, _MARK, _APOSTROPHE, _SPACE, _NEWLINE = range(6)
# Adjacent character classes that always form a word boundary under both common pre-tokenizer patterns.
_WORD_BOUNDARIES = {
    _LETTER: (_MARK, _APOSTROPHE, _SPACE, _NEWLINE),
    _MARK: (_LETTER, _SPACE, _NEWLINE),
    _APOSTROPHE: (_SPACE, _NEWLINE),
}
# The two corresponding pipelines: one keeps each word's leading space, the other lowercases words.
_BYTE_LEVEL_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]
_LOWERCASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def with_token_ids(documents_df: DataFrame, vocab_path: str) -> DataFrame:
    """Tokenize ``text`` without truncation into an ``ids`` column, replacing any existing one.

    Special tokens are not added, but those that appear literally in a text get their ids. Null or empty text
    yields no ids, and ties in merge rank go to the leftmost pair. Duplicate rows are encoded identically, other
    columns pass through, and empty input gives empty output. ``vocab_path`` only needs to exist on the driver.
    """
    vocab_broadcast = _broadcast_vocabulary(documents_df, vocab_path)

    @arrow_udf("binary")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(vocab_broadcast.value).encode, batches)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each reference to ids.
    return documents_df.withColumn(
        "ids", bpe_encode.asNondeterministic()(text_or_empty("text"))
    )


def with_decoded_text(df: DataFrame, vocab_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing any existing one.

    Special tokens are kept, unknown ids are skipped, and null ids decode to an empty string. Invalid UTF-8
    is replaced with U+FFFD. If the vocabulary has no decoder, the raw tokens are joined with spaces.
    """
    vocab_broadcast = _broadcast_vocabulary(df, vocab_path)

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(vocab_broadcast.value).decode, batches)

    return df.withColumn("decoded", bpe_decode(coalesce("ids", lit(b""))))


def with_round_trip(documents_df: DataFrame, vocab_path: str) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_text`, using one Python worker per task instead of two."""
    vocab_broadcast = _broadcast_vocabulary(documents_df, vocab_path)

    @arrow_udf("struct<ids: binary, decoded: string>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocab_broadcast.value)
        for ids in map(Encoder(vocab_broadcast.value).encode, batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    struct_col = unique_column_name(documents_df, "round_trip")
    df = documents_df.withColumn(struct_col, bpe_round_trip(text_or_empty("text")))
    return df.withColumns(
        {name: col(struct_col)[name] for name in ("ids", "decoded")}
    ).drop(struct_col)


def _broadcast_vocabulary(df: DataFrame, vocab_path: str) -> Broadcast:
    limit_arrow_batch_size(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        Path(vocab_path).read_text(encoding="utf-8")
    )


class Encoder:
    """Encodes batches of texts, given the content of a vocabulary file.

    Texts are split into fragments at guaranteed word boundaries, and each distinct fragment is encoded once.
    Most are a single plain word; the rest go through the file's normalizer and pre-tokenizer first.
    """

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        steps = _get_stage_steps(spec["normalizer"], "normalizers") + _get_stage_steps(
            spec["pre_tokenizer"], "pretokenizers"
        )
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [
            token["normalized"] and spec["normalizer"] for token in added_tokens
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or not any(step["type"] == "ByteLevel" for step in steps)
        ):
            raise ValueError(
                "the vocabulary must be byte-level BPE without dropout, prefixes or token options"
            )

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            )
        )
        self._inner = {symbol: vocab[symbol] for symbol in _BYTE_TO_UNICODE}
        self._final = {
            symbol: vocab[symbol + (model["end_of_word_suffix"] or "")]
            for symbol in _BYTE_TO_UNICODE
        }
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")
        empty_model = {**model, "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": empty_model, "added_tokens": []})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._lower_case = steps == _LOWERCASE_STEPS
        self._knows_words = self._lower_case or steps == _BYTE_LEVEL_STEPS

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            self._word_ends(data)
            if self._knows_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = is_boundary.nonzero()[0]
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._encode_distinct(fragments.dictionary.cast(pa.string())).take(
                fragments.indices
            )
        )
        return to_binary_array(ids, offsets[boundaries.searchsorted(text_offsets)])

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are guaranteed word boundaries. Added tokens are never split."""
        char_to_class = dict.fromkeys(string.punctuation + string.digits, _MARK)
        char_to_class |= {"'": _APOSTROPHE, " ": _SPACE, "\n": _NEWLINE}
        char_to_class |= dict.fromkeys("".join(self._added), _OTHER) | dict.fromkeys(
            string.ascii_letters, _LETTER
        )
        char_classes = _translate_bytes(
            data, [char_to_class.get(chr(byte), _OTHER) for byte in range(256)]
        )
        is_letter = np.zeros((256, 256), bool)
        for lead_byte, trail_byte in (
            letter.encode() for letter in _PLAIN_LETTERS if not letter.isascii()
        ):
            is_letter[lead_byte, trail_byte] = True
        lead_offsets = (data[:-1] >= 0xC0).nonzero()[0]
        lead_offsets = lead_offsets[
            is_letter[data[lead_offsets], data[lead_offsets + 1]]
        ]
        char_classes[lead_offsets] = char_classes[lead_offsets + 1] = _LETTER

        is_boundary = np.zeros(len(data) + 1, bool)
        boundary_table = [
            pair % 8 in _WORD_BOUNDARIES.get(pair // 8, ()) for pair in range(256)
        ]
        is_boundary[1:-1] = _translate_bytes(
            char_classes[:-1] * np.uint8(8) + char_classes[1:], boundary_table
        )
        # A single newline between words is its own fragment; how longer whitespace splits depends on what follows.
        is_boundary[1:-1] |= (
            is_boundary[:-2]
            & (char_classes[:-1] == _NEWLINE)
            & (char_classes[1:] == _LETTER)
        )
        return is_boundary

    def _encode_distinct(self, fragments: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            fragments, f"^ ?[{_PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._knows_words
        parts = [
            self._encode_plain(fragments.filter(is_plain)),
            self._encode_any(fragments.filter(~is_plain)),
        ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(parts[0]) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(
            pc.utf8_lower(pc.ascii_ltrim(words, " ")) if self._lower_case else words
        )
        symbols = np.array(list(self._inner.values()), np.int32)[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = np.array(list(self._final.values()))[data[last_indices]]
        tokens, lengths = self._rules.merge_words(symbols, np.diff(offsets))
        return to_binary_array(tokens.astype("<u4"), lengths_to_offsets(lengths))

    def _encode_any(self, fragments: pa.Array) -> pa.Array:
        words_by_fragment = [
            list(self._words(fragment)) for fragment in fragments.to_pylist()
        ]
        words = list(chain.from_iterable(words_by_fragment))
        symbols = np.fromiter(chain.from_iterable(words), np.int32)
        tokens, lengths = self._rules.merge_words(
            symbols, np.fromiter(map(len, words), np.int64)
        )
        return to_binary_array(
            tokens.astype("<u4"),
            lengths_to_offsets(lengths)[
                lengths_to_offsets(list(map(len, words_by_fragment)))
            ],
        )

    def _words(self, fragment: str) -> Iterator[list[int]]:
        """Yield the symbol ids of each word. An added token is treated as a single-symbol word."""
        for part in self._added_pattern.split(fragment):
            if part in self._added:
                yield [self._added[part]]
            elif part:
                for word, _ in self._split(self._normalize(part)):
                    yield [*map(self._inner.get, word[:-1]), self._final[word[-1]]]


class Decoder:
    """Decodes batches of packed ids, given the content of a vocabulary file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("the vocabulary must have a byte-level decoder or none")
        vocab = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._separator = b"" if spec["decoder"] else b" "
        unicode_to_byte = {symbol: byte for byte, symbol in enumerate(_BYTE_TO_UNICODE)}
        # The last entry is an empty sentinel that out-of-range ids map to.
        pieces = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            is_byte_level = spec["decoder"] and all(
                symbol in unicode_to_byte for symbol in token
            )
            pieces[token_id] = (
                bytes(map(unicode_to_byte.get, token))
                if is_byte_level
                else token.encode() + self._separator
            )
        self._pieces = pa.array(pieces, pa.large_binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to text."""
        data, offsets = flatten_bytes(ids)
        text_bytes, token_offsets = flatten_bytes(
            self._pieces.take(np.minimum(data.view("<u4"), len(self._pieces) - 1))
        )
        text_offsets = token_offsets[offsets // ID_BYTES].tolist()
        texts = (
            text_bytes[start:end].tobytes().removesuffix(self._separator)
            for start, end in zip(text_offsets, text_offsets[1:])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _translate_bytes(data: np.ndarray, table: list[int]) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(bytes(table)), np.uint8)
