"""A small byte-level convolutional network implemented in numpy.

Text is split into overlapping chunks. The one-hot bytes of each chunk pass through a convolution, max-pooling
and a hidden layer. The output layer maps the mean activations over all chunks to a single probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 128
FILTER_WIDTH = 4
# Chunks overlap enough that every filter window is fully contained in one chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
FILTERS = 32
HIDDEN_UNITS = 16
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING = 0xFF
# Sized so that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split the text into overlapping rows of ``CHUNK_BYTES``. The last row is aligned to the end of the text."""
    symbols = np.frombuffer(text.ljust(CHUNK_BYTES, bytes([PADDING])), np.uint8)
    last_start = len(symbols) - CHUNK_BYTES
    starts = np.minimum(
        np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE), last_start
    )
    return np.lib.stride_tricks.sliding_window_view(symbols, CHUNK_BYTES)[starts]


@dataclass
class ByteCnn:
    """The network's weights. ``filters[i, b]`` holds each filter's weight for byte ``b`` at kernel offset ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Predict the probability of label 1 from the full text, without truncation."""
        chunks = split_into_chunks(text)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in batches]
        )
        return float(self._combine(self._judge(pooled)[None])[0])

    def gradients(
        self, examples: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the mean cross-entropy gradient for each weight. All examples must have the same chunk count."""
        chunks = examples.reshape(-1, CHUNK_BYTES)
        feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        max_indices = feature_maps.argmax(axis=0)
        activations = self._judge(pooled)
        errors = (
            self._combine(activations.reshape(*examples.shape[:2], HIDDEN_UNITS))
            - labels
        )
        grad_output = np.repeat(errors, examples.shape[1]) / len(chunks)
        grad_hidden = np.outer(grad_output, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max-pooling backpropagates a filter's gradient only to the bytes in its argmax window.
        grad_filters = np.zeros(self.filters.shape)
        for offset in range(FILTER_WIDTH):
            np.add.at(
                grad_filters[offset],
                (
                    np.take_along_axis(chunks, max_indices + offset, 1),
                    np.arange(FILTERS),
                ),
                grad_pooled,
            )
        return {
            "filters": grad_filters,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_output @ activations,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return feature maps of shape (position, chunk, filter). On one-hot input, convolution is a sum of lookups."""
        symbols = np.ascontiguousarray(chunks.T, np.intp)
        feature_maps = self.filters[0].take(symbols[:CHUNK_STRIDE], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                symbols[offset : offset + CHUNK_STRIDE], axis=0
            )
        return feature_maps

    def _judge(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _combine(self, activations: np.ndarray) -> np.ndarray:
        log_odds = (
            activations.mean(axis=1, dtype=np.float64) @ self.output + self.output_bias
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def init_model(rng: np.random.Generator) -> ByteCnn:
    """Initialize a model with random filters and a zero output layer, so it predicts 0.5 for every text."""
    return ByteCnn(
        filters=rng.normal(0, 0.1, (FILTER_WIDTH, 256, FILTERS)).astype(np.float32),
        hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)).astype(np.float32),
        hidden_bias=np.full(HIDDEN_UNITS, 0.5, np.float32),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def train(
    texts_by_label: Sequence[Sequence[np.ndarray]], prior: float, steps: int, seed: int
) -> ByteCnn:
    """Train all weights with Adam on chunked texts grouped by label (0 and 1).

    Batches are class-balanced; the output bias is then corrected with ``prior``, the true fraction of label 1.
    If either label has no texts, training is skipped and the model always predicts the prior.
    """
    rng = np.random.default_rng(seed)
    model = init_model(rng)
    labels = np.arange(32) % 2
    first_moments = {
        name: np.zeros_like(weights) for name, weights in vars(model).items()
    }
    second_moments = {
        name: np.zeros_like(weights) for name, weights in vars(model).items()
    }
    for step in range(1, steps + 1 if all(texts_by_label) else 0):
        examples = np.array(
            [_sample_augmented_example(texts_by_label[label], rng) for label in labels]
        )
        learning_rate = (
            0.02
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(examples, labels).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            getattr(model, name)[...] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-4)
            )
    model.output_bias += np.log(prior / (1 - prior))
    return model


def _sample_augmented_example(
    texts: Sequence[np.ndarray], rng: np.random.Generator
) -> np.ndarray:
    """Sample three chunks from a random text and apply data augmentation.

    With probability 1/8 the chunks are truncated, since short labelled texts are rare. With probability 1/2 the
    alphabet is randomly permuted, so the filters learn text structure instead of overfitting to specific words.
    """
    chunks = texts[rng.integers(len(texts))]
    example = chunks[rng.integers(len(chunks), size=3)]
    if rng.random() < 1 / 8:
        example[:, rng.integers(CHUNK_BYTES // 8, CHUNK_BYTES) :] = PADDING
    byte_map = np.arange(256, dtype=np.uint8)
    if rng.random() < 1 / 2:
        permutation = rng.permutation(26)
        for first_letter in b"Aa":
            byte_map[first_letter : first_letter + 26] = first_letter + permutation
    return byte_map[example]
