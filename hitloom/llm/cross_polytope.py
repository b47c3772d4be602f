"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance").

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation, and the rotated
unit vector hashes to the nearest signed axis. Each table concatenates several such hashes; the last one
uses only as many axes as the table's remaining bits allow.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column. The column length must be a power of two."""
    result = np.array(columns, order="C")
    stride = 1
    while stride < len(result):
        pairs = result.reshape(len(result) // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result / np.sqrt(len(result))


def polytope_bits(dimension: int) -> int:
    """Return the number of bits needed to encode a signed axis, after padding the dimension to a power of two."""
    return (dimension - 1).bit_length() + 1


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash tables of ``2 ** bits`` buckets each. Bucket ids are unique across tables."""

    dimension: int
    bits: int
    tables: int
    seed: int = 0

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the buckets most likely to hold neighbours, by (vector, table, rank). Rank 0 is the vector's own."""
        unit_vectors = np.zeros((1 << polytope_bits(self.dimension) - 1, len(vectors)))
        unit_vectors[: self.dimension] = (
            vectors / np.abs(vectors).max(axis=1, keepdims=True)
        ).T
        unit_vectors /= np.linalg.norm(unit_vectors, axis=0)
        return np.stack(
            [
                self._probe_table(unit_vectors, table_id, num_probes)
                for table_id in range(self.tables)
            ],
            axis=1,
        )

    def _probe_table(
        self, unit_vectors: np.ndarray, table_id: int, num_probes: int
    ) -> np.ndarray:
        buckets = np.full((unit_vectors.shape[1], 1), table_id)
        bucket_scores = np.zeros((unit_vectors.shape[1], 1))
        for projections in self._nearness_to_vertices(unit_vectors, table_id):
            vertices, vertex_scores = _top_k(projections, num_probes)
            # Prune candidates: the i-th best bucket with the j-th best vertex ranks below i * j - 1 other pairs.
            i, j = (
                np.outer(
                    np.arange(1, bucket_scores.shape[1] + 1),
                    np.arange(1, vertex_scores.shape[1] + 1),
                )
                <= num_probes
            ).nonzero()
            top_indices, bucket_scores = _top_k(
                bucket_scores[:, i] + vertex_scores[:, j], num_probes
            )
            buckets = np.take_along_axis(
                buckets[:, i] * projections.shape[1] + vertices[:, j], top_indices, 1
            )
        return buckets

    def _nearness_to_vertices(
        self, unit_vectors: np.ndarray, table_id: int
    ) -> Iterator[np.ndarray]:
        """Yield the weighted projection of each vector onto each signed axis, for each polytope of a table."""
        rng = np.random.RandomState([self.seed, table_id])
        bits_per_polytope = polytope_bits(self.dimension)
        for bit_offset in range(0, self.bits, bits_per_polytope):
            bits = min(bits_per_polytope, self.bits - bit_offset)
            rotated = unit_vectors
            for signs in rng.choice([-1.0, 1.0], (3, len(unit_vectors), 1)):
                rotated = hadamard(rotated * signs)
            axes = rotated[: 1 << bits - 1]
            # Polytopes with more axes get more weight: a bucket's members lie closer to its vertex.
            yield np.concatenate([axes, -axes]).T * np.sqrt(bits)


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries in each row, in descending order."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, 1)
