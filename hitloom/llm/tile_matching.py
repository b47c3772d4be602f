"""Executor-side steps of near-duplicate detection: sketching, candidate filtering and exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from hitloom.llm import hyperminhash
from hitloom.llm.batches import flatten_bytes

# Sentinel band for tiles whose candidate pairs may come from any LSH band.
ANY_BAND = -1

_Numbers = int | np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    Attributes:
        shingle_words: Words per shingle.
        threshold: Minimum Jaccard similarity between two shingle sets, compared without rounding.
        miss_rate: Acceptable LSH false negative rate for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band_width(self) -> int:
        """Number of registers per LSH band."""
        return hyperminhash.band_width(self.threshold, self.miss_rate)

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to be verified: five standard errors below the threshold."""
        return self.threshold - 5 * math.sqrt(
            self.threshold * (1 - self.threshold) / hyperminhash.BUCKETS
        )


class TileMatcher:
    """Compares each ``is_row`` document with each ``is_column`` document within a tile."""

    def __init__(self, config: SimilarityConfig) -> None:
        self.shingle_words = config.shingle_words
        self.band_width = config.band_width
        self.least_estimate = config.least_estimate
        self.numerator, self.denominator = (
            Fraction(config.threshold).limit_denominator().as_integer_ratio()
        )

    def reaches(self, count: _Numbers, total: _Numbers) -> _Numbers:
        """Return whether ``count / total`` meets the threshold, using integer arithmetic to avoid rounding."""
        return count * self.denominator >= total * self.numerator

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, 128-bit digest and HyperMinHash registers of each document's shingle set."""
        for batch in batches:
            sizes, digests, registers = [], [], []
            for hashes in self._sets(batch):
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes))
                registers.append(
                    hyperminhash.sketch(hashes).tobytes() if len(hashes) else b""
                )
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(registers, pa.binary()),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns],
                ["doc_id", "n_shingles", "digest", "registers"],
            )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each document into one row per distinct shingle hash."""
        for batch in batches:
            shingle_sets = list(self._sets(batch))
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter the tile to documents that belong to at least one candidate pair."""
        registers = (
            flatten_bytes(tile["registers"].combine_chunks())[0]
            .view("<u2")
            .reshape(-1, hyperminhash.BUCKETS)
        )
        is_candidate = np.zeros(len(tile), bool)
        sizes = tile["n_shingles"].to_numpy()
        components = tile["component"].to_numpy()
        for i, candidates in self._likely_pairs(tile, registers, sizes, components):
            is_candidate[i] = is_candidate[candidates] = True
        return tile.drop_columns(["n_shingles", "registers"]).filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify the tile's candidate pairs and map each merged component to the smallest connected component ID."""
        shingle_sets = list(self._sets(tile))
        tile, shingle_sets = tile.filter(
            [len(hashes) > 0 for hashes in shingle_sets]
        ), [hashes for hashes in shingle_sets if len(hashes)]
        registers = np.array([hyperminhash.sketch(hashes) for hashes in shingle_sets])
        sizes = np.array(list(map(len, shingle_sets)))
        original_components = tile["component"].to_numpy()
        components = original_components.copy()
        for i, candidates in self._likely_pairs(tile, registers, sizes, components):
            for j in candidates:
                min_component, max_component = sorted((components[i], components[j]))
                if min_component != max_component and self._are_linked(
                    shingle_sets[i], shingle_sets[j]
                ):
                    components[components == max_component] = min_component
        is_changed = components != original_components
        return pa.table(
            {
                "node": original_components[is_changed],
                "component": components[is_changed],
            }
        )

    def _sets(self, batch: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            hyperminhash.shingle_hashes(text.as_py(), self.shingle_words)
            for text in batch["text"]
        )

    def _likely_pairs(
        self,
        tile: pa.Table,
        registers: np.ndarray,
        sizes: np.ndarray,
        components: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's index with the indices of its candidate matches in other components.

        The caller may merge ``components`` in place between iterations.
        """
        band = tile["band"][0].as_py()
        doc_ids = tile["doc_id"].to_numpy()
        is_row = tile["is_row"].to_numpy()
        is_column = tile["is_column"].to_numpy()
        for i in is_row.nonzero()[0]:
            needs_comparison = (
                is_column
                & (~is_row | (doc_ids > doc_ids[i]))
                & (components != components[i])
            )
            candidates = (
                needs_comparison
                & self.reaches(np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i]))
            ).nonzero()[0]
            if len(candidates) and band != ANY_BAND:
                # A pair can collide in several LSH buckets, so compare it only in its first shared band.
                first_band = hyperminhash.first_shared_band(
                    registers[i], registers[candidates], self.band_width
                )
                candidates = candidates[first_band == band]
            if len(candidates):
                estimates = hyperminhash.estimate_jaccard(
                    registers[i], sizes[i], registers[candidates], sizes[candidates]
                )
                candidates = candidates[estimates >= self.least_estimate]
            if len(candidates):
                yield i, candidates

    def _are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self.reaches(
            intersection_size, len(left) + len(right) - intersection_size
        )
