"""HyperMinHash: MinHash with minima stored as 16-bit floating-point numbers.

The top bits of a hash select a bucket. Each register stores the leading-zero count of its bucket's minimum hash
and the first mantissa bits after the leading one; an empty bucket is 0.
Based on Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2020).
"""

import numpy as np

from tablewright.llm.arrays import combine_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Maximum false negative rate: the probability that two sets exactly at the threshold share no LSH band.
MAX_MISS_RATE = 1e-5
# Number of standard errors an estimate may fall below the threshold before the pair is pruned.
ESTIMATE_SLACK = 5
_VALUE_BITS = 53


def compute_registers(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute one row of registers per set, where `hashes[i]` belongs to set `set_indices[i]`."""
    empty = np.uint64(1 << _VALUE_BITS)
    minima = np.full(n_sets * BUCKETS, empty)
    np.minimum.at(
        minima,
        set_indices * BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(np.int64),
        hashes & (empty - 1) | 1,
    )
    fraction, exponent = np.frexp(minima.astype(float))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((leading_zeros + 1) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(n_sets, BUCKETS)
    )


def choose_band_width(threshold: float) -> int:
    """Return the largest band width whose miss rate at `threshold` is at most `MAX_MISS_RATE`, falling back to 1."""
    valid_widths = [
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (BUCKETS // width) <= MAX_MISS_RATE
    ]
    return max(valid_widths, default=1)


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own random probe sequence, shared by all sets."""
    probes = (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
        .T
    )
    dense = sketches.copy()
    rows, buckets = np.nonzero((sketches == 0) & sketches.any(axis=1, keepdims=True))
    for probe in probes:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = sketches[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def bands(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit LSH key per set and band of `width` registers. Keys are seeded by band to keep bands distinct."""
    n_bands = BUCKETS // width
    dense = _densify(sketches)[:, : n_bands * width].reshape(
        len(sketches), width, n_bands
    )
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(sketches), 1))
    for i in range(width):
        keys = combine_hashes(keys, dense[:, i])
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's collision-corrected Jaccard similarity to `sketch` and the number of buckets used.

    Different minima with the same leading-zero count share a mantissa with probability `1 / 2 ** MANTISSA_BITS`.
    Registers that differ only in the mantissa therefore give an estimate of how many equal registers are collisions.
    """
    n_used = np.maximum(((sketch | candidates) != 0).sum(axis=1), 1)
    differences = sketch ^ candidates
    n_equal = ((differences == 0) & (sketch != 0)).sum(axis=1)
    n_mantissa_mismatches = (
        (differences != 0) & (differences < 1 << MANTISSA_BITS)
    ).sum(axis=1)
    return (
        n_equal - n_mantissa_mismatches / ((1 << MANTISSA_BITS) - 1)
    ) / n_used, n_used


def may_reach_threshold(
    sketch: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of candidates whose similarity to `sketch` may reach `threshold`, allowing for estimation error."""
    estimate, n_used = estimate_jaccard(sketch, candidates)
    return estimate >= threshold - ESTIMATE_SLACK * np.sqrt(
        threshold * (1 - threshold) / n_used
    )
