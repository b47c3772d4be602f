"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a shingle's hash select a bucket. Each bucket stores its minimum hash in a 16-bit register
with a floating-point encoding: five bits for the leading zero count and ten for the mantissa. Sketches are
densified so that short texts can be banded too: an empty bucket copies the register of a non-empty one and
sets the top bit (``BORROWED``).
"""

import numpy as np
import xxhash

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
REGISTER_BYTES = 2
MANTISSA_BITS = 10
MAX_ZEROS = 31
BORROWED = 1 << 15

# Row b is the fixed random probe order used to densify bucket b, starting with b itself.
_DONOR_BUCKETS = np.argsort(
    np.random.RandomState(0).random_sample((BUCKETS, BUCKETS)) - np.eye(BUCKETS)
).astype(np.uint8)
_DONOR_RANKS = np.ascontiguousarray(np.argsort(_DONOR_BUCKETS).T, np.uint8)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words yields one shingle of all its words, and a text without words yields none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(shingle_words, len(words))
    hashes = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for shift in range(width):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _ODD_MULTIPLIER
    hashes.sort()
    return hashes[_run_start_mask(hashes)]


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a sorted, non-empty array of hashes."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    is_bucket_min = _run_start_mask(buckets)
    filled_buckets = buckets[is_bucket_min]
    # Express each minimum as a fraction of its bucket's range, using the 53 bits a double holds exactly.
    minima = (
        hashes[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(11) | np.uint64(1)
    ) / 2.0**53
    fractions, exponents = np.frexp(minima)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(BUCKETS, "<u2")
    registers[filled_buckets] = (
        np.minimum(-exponents, MAX_ZEROS) << MANTISSA_BITS | mantissas
    )
    donor_ranks = _DONOR_RANKS[filled_buckets].min(axis=0)
    empty_buckets = donor_ranks.nonzero()[0]
    registers[empty_buckets] = (
        registers[_DONOR_BUCKETS[empty_buckets, donor_ranks[empty_buckets]]] | BORROWED
    )
    return registers


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several others, correcting for random collisions."""
    is_filled = registers < BORROWED
    n_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_filled = np.count_nonzero((other_registers < BORROWED) | is_filled, axis=1)
    collisions = expected_collisions(size, other_sizes)
    return np.maximum((n_matches - collisions) / (n_filled - collisions), 0)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed, with the set's size per bucket as its rate.
    Two minima collide if they fall into the same mantissa step, and the step size halves with each leading zero.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, MAX_ZEROS + 2)
    p_both_above = np.exp(-np.outer(rate + other_rates, lower_bounds))
    step_sizes = lower_bounds / (1 << MANTISSA_BITS)
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * ((p_both_above - p_both_above**2) * step_sizes).sum(axis=1)
    )


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width, in registers, with a false negative rate of at most ``miss_rate`` at ``threshold``."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def first_shared_band(
    registers: np.ndarray, other_registers: np.ndarray, width: int
) -> np.ndarray:
    """For each other sketch, return the index of the first band that fully matches ``registers``, or -1 if none does."""
    n_bands = BUCKETS // width
    band_matches = (
        (other_registers == registers)[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .all(axis=2)
    )
    return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
