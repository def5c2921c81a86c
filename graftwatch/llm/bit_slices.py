"""Bit-sliced Hamming distance comparison of 64-bit fingerprints, 64 at a time.

Fingerprints are stored transposed: a block holds 64 of them, one per lane, as 64 words (bit planes), one for each
bit position. A probe is compared with a block plane by plane, and the differing bits are accumulated in counters
that are also bit-sliced.
"""

from collections.abc import Iterator

import numpy as np

LANES = 64

_ALL_LANES_MASK = np.uint64((1 << LANES) - 1)
_LOWER_LANE_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one word per bit position and block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    blocks = (probes + 1) // LANES
    while len(probes):
        start, stop = (
            np.clip(bound - blocks * LANES, 0, LANES)
            for bound in (probes + 1, ends[probes])
        )
        lane_masks = _LOWER_LANE_MASKS[stop] & ~_LOWER_LANE_MASKS[start]
        hits, match_masks = find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        hit_indices, lane_indices = np.nonzero(unpack_bits(match_masks))
        yield probes[hits][hit_indices], blocks[hits][
            hit_indices
        ] * LANES + lane_indices
        has_next_block = (blocks + 1) * LANES < ends[probes]
        probes, blocks = probes[has_next_block], blocks[has_next_block] + 1


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Returns matching probes' indices and lane masks.

    The counters are initialised so that they overflow exactly when the distance exceeds the radius. A comparison
    exits early once all lanes of its block have overflowed.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = np.array(
        [
            np.full(len(probes), _ALL_LANES_MASK * (initial_count >> shift & 1))
            for shift in range(counter_bits)
        ],
        np.uint64,
    )
    probe_indices = np.arange(len(probes))
    lane_masks = lane_masks.copy()
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        # Use a carry-save adder to add two planes to the lowest counter bit at once.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        lane_masks &= ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks = (
                probe_indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters.take(active, axis=1)
            if not len(probe_indices):
                break
    return probe_indices, lane_masks
