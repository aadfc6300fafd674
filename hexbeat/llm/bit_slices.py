"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: a block of 64 becomes 64 machine words, one per bit position, with one lane
per fingerprint. The distance counters are also bit-sliced, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hexbeat.llm.batches import segment_ids, concat_ranges
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BITS = LANES = 64
# Number of fingerprint-to-block comparisons per batch, which bounds the pairs held in memory.
COMPARISON_BATCH_SIZE = 2**15
PRUNE_INTERVAL_PLANES = 8

_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of same-bucket pairs within Hamming distance ``radius``. Buckets must be contiguous."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    probes = segment_ids(n_blocks)
    blocks = concat_ranges(starts // LANES, n_blocks)
    for offset in range(0, len(probes), COMPARISON_BATCH_SIZE):
        probe, block = (
            values[offset : offset + COMPARISON_BATCH_SIZE]
            for values in (probes, blocks)
        )
        lo, hi = (
            np.clip(bound[probe] - block * LANES, 0, LANES) for bound in (starts, ends)
        )
        matches, lane_masks = _find_lanes_within_radius(
            planes,
            fingerprints[probe],
            block,
            _LOW_LANE_MASKS[hi] & ~_LOW_LANE_MASKS[lo],
            radius,
        )
        row, lane = np.nonzero(_unpack_bits(lane_masks))
        yield probe[matches[row]], block[matches[row]] * LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into uint64 bit planes, indexed by bit position and block."""
    transposed = np.ascontiguousarray(
        _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the comparisons that have lanes within ``radius``, and the bitmasks of those lanes.

    Counters are biased to overflow as soon as the distance exceeds the radius. A block is pruned once all its lanes
    have overflowed.
    """
    n_counter_bits = max(radius.bit_length(), 1)
    bias = 2**n_counter_bits - 1 - radius
    counter_bits = [
        np.full(len(lane_masks), _LOW_LANE_MASKS[LANES * (bias >> i & 1)])
        for i in range(n_counter_bits)
    ]
    indices = np.arange(len(lane_masks))
    for bit in range(0, BITS, 2):
        x, y = (
            planes[position][blocks] ^ -(probes >> position & 1)
            for position in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at a time; only its carry propagates to the higher counter bits.
        partial_sum = counter_bits[0] ^ x
        counter_bits[0], carry = partial_sum ^ y, counter_bits[0] & x | partial_sum & y
        for i in range(1, n_counter_bits):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PRUNE_INTERVAL_PLANES == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks, *counter_bits = (
                values[active]
                for values in (indices, probes, blocks, lane_masks, *counter_bits)
            )
    return indices, lane_masks
