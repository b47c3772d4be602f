"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers").

A k-mer (``k`` consecutive code points) is an anchor if its first or last s-mer has the minimum hash of
all its s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors regardless
of its position, and any passage of ``2k - s - 1`` code points contains at least one.

A fingerprint is base64-encoded with five bytes per anchor: the gap from the previous anchor and the hash.
"""

import base64
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from hitloom.functions.columns import unique_column_name
from hitloom.llm.batches import limit_arrow_batch_size, text_or_empty

K, S = 32, 8
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_HASH_BASE = 0x9E3779B1


def with_fingerprints(documents: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Add or overwrite a ``fingerprint`` column computed from each document's full ``text``.

    Identical texts, including duplicate rows, get identical fingerprints. Null or empty text gets an empty
    fingerprint, and text too short to contain an anchor is hashed as a single anchor. If several s-mers tie
    for the minimum hash, the k-mer is an anchor as long as one is at either end. Other columns pass through,
    and empty input gives empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("fingerprint", fingerprint("text", k, s))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], k: int = K, s: int = S
) -> DataFrame:
    """Fingerprint ``text`` as in :func:`with_fingerprints` and compare it with each column in ``other_cols``.

    Adds ``<name>_fingerprint`` and ``near_<name>``, the column's :func:`fingerprint_similarity` to ``text``.
    Everything runs in one Python worker. Nesting the column functions would need two workers per task and
    round-trip every fingerprint through the JVM.
    """
    _check_lengths(k, s)
    limit_arrow_batch_size(df.sparkSession)
    fingerprint_cols = ["fingerprint", *(f"{name}_fingerprint" for name in other_cols)]
    similarity_cols = [f"near_{name}" for name in other_cols]
    fields = [f"`{name}`: string" for name in fingerprint_cols] + [
        f"`{name}`: double" for name in similarity_cols
    ]

    @arrow_udf(f"struct<{', '.join(fields)}>")
    def syncmer_comparison(*columns: pa.Array) -> pa.Array:
        text_fingerprints, *other_fingerprints = (
            _fingerprint_batch(texts, k, s) for texts in columns
        )
        similarities = [
            _similarity_batch(text_fingerprints, other) for other in other_fingerprints
        ]
        return pa.StructArray.from_arrays(
            [text_fingerprints, *other_fingerprints, *similarities],
            fingerprint_cols + similarity_cols,
        )

    result_col = unique_column_name(df, "comparison")
    df = df.withColumn(
        result_col, syncmer_comparison(*map(text_or_empty, ["text", *other_cols]))
    )
    return df.withColumns(
        {name: col(result_col)[name] for name in fingerprint_cols + similarity_cols}
    ).drop(result_col)


def fingerprint(text: Column | str, k: int = K, s: int = S) -> Column:
    """Compute the fingerprint of a text column. See :func:`with_fingerprints` for details."""
    _check_lengths(k, s)

    @arrow_udf("string")
    def syncmer_fingerprint(texts: pa.Array) -> pa.Array:
        return _fingerprint_batch(texts, k, s)

    return syncmer_fingerprint(text_or_empty(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity (0 to 1) of two fingerprints, matching anchors by hash and position.

    A null fingerprint is treated as empty, and two empty fingerprints have a similarity of 1.
    """

    @arrow_udf("double")
    def syncmer_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return _similarity_batch(left_batch, right_batch)

    return syncmer_similarity(left, right)


def find_shared_passages(left: Column | str, right: Column | str) -> Column:
    """Find runs of consecutive anchors shared by two fingerprints, ordered by position in the left text.

    Each run has the zero-based code point offset of its first anchor in both texts (``start``, ``other_start``),
    the offset of its last anchor in the left text (``last``), and its anchor count (``anchors``).
    """
    fields = ("start", "other_start", "last", "anchors")

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in fields)}>>")
    def syncmer_passages(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        passages = [
            _find_passages(a.as_py(), b.as_py())
            for a, b in zip(left_batch, right_batch)
        ]
        return pa.array(
            passages, pa.list_(pa.struct([(name, pa.int64()) for name in fields]))
        )

    return syncmer_passages(left, right)


def closed_syncmers(text: str, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of a text's anchors."""
    symbols = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint32(1)
    if len(symbols) >= k:
        smer_hashes = rolling_hashes(symbols, s)
        min_hashes = _rolling_reduce(
            smer_hashes, k - s + 1, lambda left, right, _: np.minimum(left, right)
        )
        positions = (
            (min_hashes == smer_hashes[: len(min_hashes)])
            | (min_hashes == smer_hashes[k - s :])
        ).nonzero()[0]
        if len(positions):
            return positions, rolling_hashes(symbols, k)[positions]
    full_text_hash = rolling_hashes(symbols, len(symbols))
    return np.zeros(len(full_text_hash), np.int64), full_text_hash


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash for each sliding window of ``width`` symbols."""
    hashes = _rolling_reduce(
        symbols,
        width,
        lambda left, right, step: left * np.uint32(pow(_HASH_BASE, step, 1 << 32))
        + right,
    )
    hashes = hashes * np.uint32(_HASH_BASE)
    return (hashes ^ hashes >> np.uint32(15)) * np.uint32(_HASH_BASE)


def _check_lengths(k: int, s: int) -> None:
    if not 0 < s < k <= s + 255:
        raise ValueError("k must exceed s by 1 to 255, and s must be positive")


def _fingerprint_batch(texts: pa.Array, k: int, s: int) -> pa.Array:
    return pa.array(
        [_encode_fingerprint(*closed_syncmers(text.as_py(), k, s)) for text in texts],
        pa.string(),
    )


def _similarity_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
    return pa.array(
        [
            _jaccard_similarity(left.as_py(), right.as_py())
            for left, right in zip(left_batch, right_batch)
        ],
        pa.float64(),
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def _encode_fingerprint(positions: np.ndarray, hashes: np.ndarray) -> str:
    anchors = np.empty(len(positions), _ANCHOR_DTYPE)
    anchors["hash"] = hashes
    anchors["gap"][:1] = positions[:1]
    anchors["gap"][1:] = positions[1:] - positions[:-1]
    return base64.b64encode(anchors.tobytes()).decode()


def _decode_fingerprint(encoded: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded or ""), _ANCHOR_DTYPE)


def _match_anchors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, position and shift of each anchor in ``left`` that has a match in ``right``.

    The n-th occurrence of a hash in ``left`` is paired with its n-th occurrence in ``right``, so repetitive
    text is no slower to match. A pair is kept if its shift is zero or equals that of an adjacent pair.
    """
    left_order = left["hash"].argsort(kind="stable")
    right_order = right["hash"].argsort(kind="stable")
    left_hashes = left["hash"][left_order]
    right_hashes = right["hash"][right_order]
    right_ranks = (
        right_hashes.searchsorted(left_hashes)
        + np.arange(len(left_hashes))
        - left_hashes.searchsorted(left_hashes)
    )
    has_match = right_ranks < right_hashes.searchsorted(left_hashes, "right")
    right_indices = np.full(len(left), -1)
    right_indices[left_order[has_match]] = right_order[right_ranks[has_match]]
    left_indices = (right_indices >= 0).nonzero()[0]
    positions = left["gap"].cumsum(dtype=np.int64)[left_indices]
    shifts = (
        right["gap"].cumsum(dtype=np.int64)[right_indices[left_indices]] - positions
    )
    is_aligned = shifts == 0
    has_same_shift = shifts[1:] == shifts[:-1]
    is_aligned[1:] |= has_same_shift
    is_aligned[:-1] |= has_same_shift
    return left_indices[is_aligned], positions[is_aligned], shifts[is_aligned]


def _jaccard_similarity(left_encoded: str | None, right_encoded: str | None) -> float:
    left = _decode_fingerprint(left_encoded)
    right = _decode_fingerprint(right_encoded)
    intersection_size = len(_match_anchors(left, right)[0])
    union_size = len(left) + len(right) - intersection_size
    return intersection_size / union_size if union_size else 1.0


def _find_passages(
    left_encoded: str | None, right_encoded: str | None
) -> list[tuple[int, int, int, int]]:
    indices, positions, shifts = _match_anchors(
        _decode_fingerprint(left_encoded), _decode_fingerprint(right_encoded)
    )
    boundaries = ((np.diff(indices) != 1) | (np.diff(shifts) != 0)).nonzero()[0] + 1
    runs = zip([0, *boundaries], [*boundaries, len(indices)])
    return [
        (
            positions[start],
            positions[start] + shifts[start],
            positions[end - 1],
            end - start,
        )
        for start, end in runs
        if end > start
    ]
