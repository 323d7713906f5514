"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: word `w` of plane `b` holds bit `b` of the block of
fingerprints `64 w` to `64 w + 63`. The 64 distance counters are also bit-sliced, one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ordermart.llm.ragged import concat_ranges, slice_by_size

BITS = 64

_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 14
# Entry `n` has the lowest `n` bits set.
_LOW_LANE_MASKS = np.array(
    [(1 << lanes) - 1 for lanes in range(BITS + 1)], np.uint64
).view(np.int64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<i8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs (i, j) with `starts[i] <= j < stops[i]` within Hamming `radius`."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    for batch in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        probe_indices = np.repeat(
            np.arange(batch.start, batch.stop), block_counts[batch]
        )
        blocks = concat_ranges(starts[batch] // BITS, block_counts[batch])
        below_start, below_stop = (
            _LOW_LANE_MASKS[(bounds[probe_indices] - blocks * BITS).clip(0, BITS)]
            for bounds in (starts, stops)
        )
        match_indices, lane_masks = _match_within_radius(
            planes,
            fingerprints[probe_indices],
            blocks,
            below_stop & ~below_start,
            radius,
        )
        rows, lanes = np.divmod(np.flatnonzero(_unpack_bits(lane_masks)), BITS)
        yield probe_indices[match_indices][rows], blocks[match_indices][
            rows
        ] * BITS + lanes


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Return the indices and lane masks of the matches.

    The counters are biased so that they overflow exactly when a distance exceeds `radius`.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), -(bias >> digit & 1), np.int64)
        for digit in range(counter_bits)
    ]
    match_indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes and the lowest counter bit in one step; only its carry propagates.
        partial_sum = diff_a ^ diff_b
        carry, counters[0] = (
            diff_a & diff_b | partial_sum & counters[0],
            partial_sum ^ counters[0],
        )
        for digit in range(1, counter_bits):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            match_indices, probes, blocks, lane_masks = (
                match_indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return match_indices, lane_masks
