"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` in its low bits. Each internal node
stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves, each in logarithmic time, and a word is finished when no mergeable pair remains.

A tree is stored as a list of levels, leaves first. Words of similar length are batched into shared level arrays
and merged with vectorized numpy operations; batches too small to vectorize are merged one word at a time.
"""

import numpy as np
import pandas as pd

from hitloom.llm.batches import lengths_to_offsets

# Sentinel that pads the end of each word and replaces any symbol merged into its predecessor.
_GAP = -1
_MIN_VECTORIZED_BATCH = 24
_LEAVES_PER_BATCH = 1 << 16


class MergeRules:
    """BPE merge rules, given as (left symbol, right symbol, result) rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        merges = merges.astype(np.int64).reshape(-1, 3)
        # Deduplicate pairs, keeping the last occurrence and therefore the later rank.
        merges = merges[
            ~pd.Index(_pair_key(merges[:, 0], merges[:, 1])).duplicated("last")
        ]
        self._pairs = pd.Index(_pair_key(merges[:, 0], merges[:, 1]))
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._results = merges[:, 2].copy()
        self._no_rank = len(merges)

    def merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to words given as a flat symbol array and lengths. Return their tokens in the same layout."""
        symbols = symbols.astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            word_indices = (depths == depth).nonzero()[0]
            batch_size = max(_LEAVES_PER_BATCH >> depth, 4 * _MIN_VECTORIZED_BATCH)
            for batch in np.array_split(
                word_indices, -(-len(word_indices) // batch_size)
            ):
                in_word = np.arange(1 << depth) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(1 << depth))[in_word]
                rows = np.full(in_word.shape, _GAP)
                rows[in_word] = symbols[positions]
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    self._merge_in_lockstep(rows.ravel(), depth)
                else:
                    for row in rows:
                        self._merge_alone(row, depth)
                symbols[positions] = rows[in_word]
        token_positions = (symbols != _GAP).nonzero()[0]
        return symbols[token_positions], np.diff(token_positions.searchsorted(offsets))

    def _keys(
        self, symbols: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            _pair_key(symbols[left_indices], symbols[right_indices])
        )
        return np.where(ranks < 0, self._no_rank, ranks) << 32 | left_indices

    def _build(
        self, symbols: np.ndarray, depth: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Build segment trees over rows of ``2 ** depth`` symbols, plus each symbol's previous and next index.

        Every row ends in ``_GAP``, which also acts as the predecessor of the row's first symbol.
        """
        prev_index = np.arange(-1, len(symbols) - 1)
        next_index = np.arange(1, len(symbols) + 1)
        prev_index[:: 1 << depth] += 1 << depth
        levels = [np.full(len(symbols), self._no_rank << 32)]
        left_indices = ((symbols[:-1] != _GAP) & (symbols[1:] != _GAP)).nonzero()[0]
        levels[0][left_indices] = self._keys(symbols, left_indices, left_indices + 1)
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return levels, prev_index, next_index

    def _merge_in_lockstep(self, symbols: np.ndarray, depth: int) -> None:
        (*levels, roots), prev_index, next_index = self._build(symbols, depth)
        no_merge_key = self._no_rank << 32
        while len(min_keys := roots[roots < no_merge_key]):
            left = min_keys & 0xFFFFFFFF
            right = next_index[left]
            predecessor = prev_index[left]
            successor = next_index[right]
            symbols[left], symbols[right] = self._results[min_keys >> 32], _GAP
            next_index[left], prev_index[successor] = successor, left
            nodes = np.concatenate([predecessor, left, right])
            keys = np.full(len(nodes), no_merge_key)
            keys[: 2 * len(min_keys)] = self._keys(
                symbols, nodes[: 2 * len(min_keys)], np.concatenate([left, successor])
            )
            for level in levels:
                level[nodes] = keys
                np.minimum(keys, level[nodes ^ 1], out=keys)
                nodes >>= 1
            roots[nodes] = keys

    def _merge_alone(self, row: np.ndarray, depth: int) -> None:
        tree, prev_index, next_index = self._build(row, depth)
        # Memoryviews yield Python ints, which are much faster than numpy scalars for per-element work.
        symbols, prev_index, next_index, results, *levels, root = map(
            memoryview, [row, prev_index, next_index, self._results, *tree]
        )
        while (rank := root[0] >> 32) < self._no_rank:
            left = root[0] & 0xFFFFFFFF
            right = next_index[left]
            successor = next_index[right]
            symbols[left], symbols[right] = results[rank], _GAP
            next_index[left], prev_index[successor] = successor, left
            for node, next_node in (
                (prev_index[left], left),
                (left, successor),
                (right, successor),
            ):
                key = (
                    self._rank_of.get(
                        _pair_key(symbols[node], symbols[next_node]), self._no_rank
                    )
                    << 32
                    | node
                )
                for level in levels:
                    level[node] = key
                    if level[node ^ 1] < key:
                        key = level[node ^ 1]
                    node >>= 1
                root[0] = key


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Combine two symbols into one integer key. The odd multiplier spreads keys across hash table slots."""
    return left * 0x9E3779B1 + right
