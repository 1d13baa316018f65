"""HyperMinHash sketches (Yu and Weber, 2020) of sets of 64-bit hashes.

The leading bits of a hash select one of ``REGISTERS`` buckets. Each bucket's minimum hash is stored
in a 16-bit register, similar to a floating-point number::

    1 bit: densified flag | 5 bits: leading zeros | 10 bits: mantissa

Empty buckets copy another bucket's register (densification; Shrivastava, 2017) so that the LSH
bands of small sets do not all collide. Densified registers are used only for banding and are
excluded from estimates.
"""

from __future__ import annotations

import numpy as np

from specimenflow.llm.words import RaggedArray, mix64

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_FRACTION_BITS = 48
_DENSIFIED_FLAG = np.uint16(1 << 15)

REGISTERS = 1 << _BUCKET_BITS
REGISTER_BYTES = 2


def sketch(sets: RaggedArray) -> np.ndarray:
    """Compute one row of sketch registers per set."""
    sentinel = np.uint64(1 << _FRACTION_BITS)
    buckets = (sets.values >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    min_hashes = np.full(len(sets) * REGISTERS, sentinel)
    np.minimum.at(
        min_hashes, sets.owners() * REGISTERS + buckets, sets.values % sentinel
    )
    min_hashes = min_hashes.reshape(-1, REGISTERS)
    fraction, exponent = np.frexp(np.maximum(min_hashes, 1).astype(float))
    leading_zeros = np.clip(_FRACTION_BITS - exponent, 0, _MAX_LEADING_ZEROS).astype(
        np.uint16
    )
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.uint16)
    is_filled = min_hashes < sentinel
    registers = np.where(
        is_filled, leading_zeros << _MANTISSA_BITS | mantissa, _DENSIFIED_FLAG
    )

    # Densify: each empty bucket probes for a filled one in its own pseudorandom order.
    sort_keys = mix64(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(
        REGISTERS, REGISTERS
    )
    rows, columns = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe_buckets in np.argsort(sort_keys, axis=0):
        source_buckets = probe_buckets[columns]
        is_hit = is_filled[rows, source_buckets]
        registers[rows[is_hit], columns[is_hit]] |= registers[
            rows[is_hit], source_buckets[is_hit]
        ]
        rows, columns = rows[~is_hit], columns[~is_hit]
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used for each sketch pair.

    The estimate is the fraction of matching registers, corrected for the chance collisions that
    the limited register width causes between unrelated sets of these sizes.
    """
    num_matches = ((left == right) & (left < _DENSIFIED_FLAG)).sum(
        axis=1, dtype=np.int16
    )
    num_used = np.maximum(
        ((left & right) < _DENSIFIED_FLAG).sum(axis=1, dtype=np.int16), 1
    )
    collisions = expected_collisions(left_sizes, right_sizes)
    return (num_matches - collisions) / (num_used - collisions), num_used


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between two disjoint sets.

    A bucket's minimum hash is approximately exponentially distributed. The product of the two
    densities is integrated over each leading-zero count and multiplied by its mantissa step width.
    """
    left_rate = left_sizes / REGISTERS
    right_rate = right_sizes / REGISTERS
    totals, inverse = np.unique(
        np.maximum(left_rate + right_rate, 1 / REGISTERS), return_inverse=True
    )
    lower_bounds = 0.5 ** np.arange(1, _MAX_LEADING_ZEROS + 2)
    tail_probs = np.exp(-totals[:, None] * lower_bounds)
    overlap = ((tail_probs - tail_probs**2) @ lower_bounds) / totals
    return REGISTERS * left_rate * right_rate * overlap[inverse] / (1 << _MANTISSA_BITS)
