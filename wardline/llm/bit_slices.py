"""Bit-sliced Hamming distances, comparing one fingerprint with 64 others at a time.

Fingerprints are stored as bit planes: word k of plane p holds bit p of fingerprints 64k to 64k + 63,
one per lane. Distances use the same layout, so a single bitwise operation updates 64 counters.
"""

from __future__ import annotations

import numpy as np

from wardline.llm import ragged

LANES = 64
BLOCKS_PER_BATCH = 1 << 14

_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)

# Candidates share long runs of adjacent bits, so each step reads eight planes strided across the fingerprint.
_PLANE_SHIFTS = np.arange(64).reshape(8, 8).T


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose ``n`` fingerprints into a bit-plane array of shape ``(64, ceil(n / 64))``."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the masked lanes of its block. Return the matching probes' indices and lane masks.

    Counters are initialized to overflow exactly when a distance exceeds the radius, which clears the lane from the
    mask. Once a block has no active lanes, its remaining planes are skipped.
    """
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _LOW_LANE_MASKS[LANES * (initial_count >> bit & 1)])
        for bit in range(width)
    ]
    indices = np.arange(len(probes))
    for shifts in _PLANE_SHIFTS:
        mismatches = [
            planes[plane].take(blocks) ^ -(probes >> plane & 1)
            for plane in shifts.tolist()
        ]
        for left, right in zip(mismatches[0::2], mismatches[1::2]):
            half_sum = left ^ right
            carry = left & right | counter_bits[0] & half_sum
            counter_bits[0] ^= half_sum
            for bit in range(1, width):
                counter_bits[bit], carry = (
                    counter_bits[bit] ^ carry,
                    counter_bits[bit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        indices, probes, blocks, lane_masks, *counter_bits = (
            arr[active] for arr in (indices, probes, blocks, lane_masks, *counter_bits)
        )
    return indices, lane_masks


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) pair. ``roots`` maps every element to the smallest member of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def cluster_within_groups(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> np.ndarray:
    """Single-linkage cluster each group at Hamming ``radius``, labeling fingerprints by their cluster's first index."""
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    starts = roots + 1
    ends = np.repeat(bounds[1:], np.diff(bounds))
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch in ragged.batch_slices(block_counts, BLOCKS_PER_BATCH):
        probes = batch.start + ragged.segment_ids(block_counts[batch])
        blocks = ragged.concat_ranges(starts[batch] // LANES, block_counts[batch])
        below_end, below_start = (
            _LOW_LANE_MASKS.take(bound[probes] - LANES * blocks, mode="clip")
            for bound in (ends, starts)
        )
        matched, lane_masks = match_lanes_within_radius(
            planes, fingerprints[probes], blocks, below_end & ~below_start, radius
        )
        match_idx, lane = np.divmod(
            np.flatnonzero(np.unpackbits(lane_masks.view(np.uint8), bitorder="little")),
            LANES,
        )
        roots = _union_sets(
            roots, probes[matched][match_idx], LANES * blocks[matched][match_idx] + lane
        )
    return roots
