"""Exact dot products of integer vectors using bit-sliced arithmetic (O'Neil and Quass, 1997).

Bit plane ``p`` of a vector holds bit ``p`` of every element. The dot product of two vectors is the sum, over all
pairs of their planes, of the popcount of the planes' bitwise AND, weighted by both planes' powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardline.llm import ragged

# Number of 64-bit lanes processed per batch, sized to fit in one core's cache.
LANES_PER_BATCH = 1 << 15


def _planes(
    plane_ids: np.ndarray, positions: np.ndarray, num_planes: int, lanes: int
) -> np.ndarray:
    """Build ``num_planes`` bit planes, setting bit ``positions[i]`` of plane ``plane_ids[i]`` for every ``i``."""
    planes = np.zeros(num_planes * lanes, np.uint64)
    np.bitwise_or.at(
        planes,
        plane_ids * lanes + (positions >> 6),
        np.uint64(1) << (positions & 63).astype(np.uint64),
    )
    return planes.reshape(num_planes, lanes)


def count_planes(
    row_ids: np.ndarray, positions: np.ndarray, lanes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count each (row id, position) pair and yield the bit-sliced counts as batches of (exponent, row ids, planes).

    All-zero planes are omitted.
    """
    keys, counts = np.unique(row_ids * (64 * lanes) + positions, return_counts=True)
    for power in range(int(counts.max(initial=0)).bit_length()):
        active_rows, bits = np.divmod(keys[(counts >> power & 1) == 1], 64 * lanes)
        row_bounds = ragged.run_bounds(active_rows)
        for batch in ragged.batch_slices(
            np.full(len(row_bounds) - 1, lanes), LANES_PER_BATCH
        ):
            bounds = row_bounds[batch.start : batch.stop + 1]
            planes = _planes(
                ragged.segment_ids(np.diff(bounds)),
                bits[bounds[0] : bounds[-1]],
                len(bounds) - 1,
                lanes,
            )
            yield power, active_rows[bounds[:-1]], planes


class SignedPlanes:
    """An integer vector stored as two's complement bit planes, where the last (sign) plane has a negative weight."""

    def __init__(self, values: np.ndarray) -> None:
        num_bits = int(np.abs(values).max()).bit_length()
        self._lanes = -(-len(values) // 64)
        self._factors = [*(1 << power for power in range(num_bits)), -(1 << num_bits)]
        self._planes = _planes(
            *np.nonzero(values >> np.arange(num_bits + 1)[:, None] & 1),
            num_bits + 1,
            self._lanes,
        )

    def totals(
        self, row_ids: np.ndarray, positions: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Sum the vector's values at ``positions``, grouped by row id. Duplicate positions count each time."""
        totals = np.zeros(num_rows, np.int64)
        for power, batch_rows, planes in count_planes(row_ids, positions, self._lanes):
            for factor, plane in zip(self._factors, self._planes):
                totals[batch_rows] += (factor << power) * np.bitwise_count(
                    planes & plane
                ).sum(axis=1, dtype=np.int64)
        return totals
