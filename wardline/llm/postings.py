"""Sorted posting lists merged by galloping search. Lists share one array, so merges are vectorized across lists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardline.llm import ragged

# Each list is scanned in blocks of this many ids, with one cursor per block.
STRETCH = 16


def galloping_search(
    ids: np.ndarray, targets: np.ndarray, cursors: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each target, return the first index in ``[cursor, end)`` with an id >= the target, or ``end`` if none.

    The step doubles until it overshoots and the search then bisects, so the cost is logarithmic in the distance moved.
    """
    low, high = cursors.copy(), ends.copy()
    active, step = np.flatnonzero(low < high), 1
    while len(active):
        probes = low[active] + np.minimum(step - 1, (high[active] - low[active]) // 2)
        is_less = ids[probes] < targets[active]
        low[active[is_less]], high[active[~is_less]] = (
            probes[is_less] + 1,
            probes[~is_less],
        )
        active = active[low[active] < high[active]]
        step = 2 * step
    return low


@dataclass(frozen=True)
class Postings:
    """A batch of posting lists, where list ``i`` is ``ids[starts[i]:ends[i]]``, ascending and without duplicates.

    Set operations pair lists by index.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def packed(cls, ids: np.ndarray, sizes: np.ndarray) -> Postings:
        bounds = ragged.bounds_from_lengths(sizes)
        return cls(ids, bounds[:-1], bounds[1:])

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Postings:
        return cls.packed(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    @classmethod
    def chained(cls, parts: Sequence[Postings]) -> Postings:
        return cls.packed(
            *map(np.concatenate, zip(*((part.flat(), part.sizes) for part in parts)))
        )

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, indices: np.ndarray) -> Postings:
        return Postings(self.ids, self.starts[indices], self.ends[indices])

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    def flat(self) -> np.ndarray:
        return self.ids[ragged.concat_ranges(self.starts, self.sizes)]

    def cycled(self, count: int) -> Postings:
        """Repeat the lists cyclically to a total of ``count`` lists, without copying their ids."""
        return self[np.arange(count) % len(self)]

    def minus(self, other: Postings) -> Postings:
        ids, list_indices, _ = other._lacking(self)
        return Postings.packed(ids, np.bincount(list_indices, minlength=len(self)))

    def union(self, other: Postings) -> Postings:
        ids, list_indices, offsets = self._lacking(other)
        merged = np.insert(
            self.flat(),
            ragged.bounds_from_lengths(self.sizes)[list_indices] + offsets,
            ids,
        )
        return Postings.packed(
            merged, self.sizes + np.bincount(list_indices, minlength=len(self))
        )

    def _lacking(self, other: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids in ``other`` missing from these lists, with each one's list index and insertion offset."""
        targets = other.flat()
        list_indices = ragged.segment_ids(other.sizes)
        steps = ragged.concat_ranges(0, other.sizes) % STRETCH
        positions = self.starts[list_indices]
        ends = self.ends[list_indices]
        for step in range(STRETCH):
            active = np.flatnonzero(steps == step)
            positions[active] = galloping_search(
                self.ids,
                targets[active],
                positions[active - 1 if step else active],
                ends[active],
            )
        missing = np.flatnonzero(
            (positions == ends) | (np.append(self.ids, 0)[positions] != targets)
        )
        return (
            targets[missing],
            list_indices[missing],
            positions[missing] - self.starts[list_indices[missing]],
        )


def subset_unions(operands: Sequence[Postings]) -> Postings:
    """Return the k-way union of every subset of the operands, ordered by subset bitmask.

    Each union reuses the result for the same subset without its last operand, so no merge is computed twice.
    """
    unions = Postings.packed(
        np.empty(0, np.int64), np.zeros(len(operands[0]), np.int64)
    )
    for operand in operands:
        unions = Postings.chained([unions, unions.union(operand.cycled(len(unions)))])
    return unions
