"""N-gram hashing and counting. Tasks emit partial counts as one row of packed arrays per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardline.llm import ragged
from wardline.llm.hash_arrays import ShardedHashTable
from wardline.llm.words import WordSpans, mix64

PACKED_SCHEMA = "shard int, keys binary, counts binary"
ENTRIES_HELD = 1 << 20

_BOUNDARY_HASHES = mix64(np.array([1, 2], np.uint64))
_MULTIPLIER = _BOUNDARY_HASHES[0] | 1


def ngram_hashes(keys: np.ndarray) -> np.ndarray:
    """Return n-gram hashes from ``keys``, which holds either the hashes themselves or the prefix and suffix hashes."""
    if len(keys) == 1:
        return keys[0]
    # Both hashes are already well mixed, so a bijective mix of the prefix hash is sufficient.
    hashes = keys[0] * _MULTIPLIER
    hashes ^= hashes >> 29
    hashes += keys[1]
    return hashes


def ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of the n-gram ending at each position, for each n up to ``order``, and the text boundaries.

    Each text consists of a start token, its words and an end token, and is implicitly left-padded with start tokens. A
    unigram's key is its hash; a longer n-gram's keys are the hashes of its prefix and suffix.
    """
    words = WordSpans.split(texts, lower=True)
    sentinels = np.repeat(words.bounds, 2)[1:-1], np.tile(_BOUNDARY_HASHES, len(texts))
    levels = [np.insert(words.hashes(), *sentinels)[None]]
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    while len(levels) < order:
        keys = np.empty((2, bounds[-1]), np.uint64)
        keys[1] = ngram_hashes(levels[-1])
        keys[0, 1:] = keys[1, :-1]
        keys[0, bounds[:-1]] = keys[1, bounds[:-1]]
        levels.append(keys)
    return levels, bounds


def _pack_columns(
    columns: np.ndarray, sort_indices: np.ndarray, run_bounds: np.ndarray
) -> pa.Array:
    records = columns.T.take(sort_indices, axis=0)
    buffers = [
        None,
        pa.py_buffer(run_bounds * records.itemsize * len(columns)),
        pa.py_buffer(records.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(run_bounds) - 1, buffers)


@dataclass(frozen=True)
class KeyCounts:
    """A batch of uint64 ``keys`` and int64 ``counts``, both with shape (columns, entries)."""

    keys: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return self.keys.shape[1]

    @property
    def hashes(self) -> np.ndarray:
        return ngram_hashes(self.keys)

    def where(self, mask: np.ndarray) -> KeyCounts:
        return KeyCounts(
            self.keys.compress(mask, axis=1), self.counts.compress(mask, axis=1)
        )

    @classmethod
    def total(cls, partials: list[KeyCounts]) -> KeyCounts:
        """Sum the counts by key, returning one entry per distinct key, sorted by hash."""
        keys, counts = (
            np.hstack(arrays)
            for arrays in zip(*((part.keys, part.counts) for part in partials))
        )
        hashes = ngram_hashes(keys)
        sort_indices = np.argsort(hashes)
        run_bounds = ragged.run_bounds(hashes[sort_indices])
        sums = [
            np.diff(
                ragged.bounds_from_lengths(column.take(sort_indices)).take(run_bounds)
            )
            for column in counts
        ]
        return cls(keys.take(sort_indices[run_bounds[:-1]], axis=1), np.stack(sums))

    def packed(self, table: ShardedHashTable) -> list:
        """Serialize the entries into ``PACKED_SCHEMA`` columns, with one row per shard that has entries."""
        shard_ids = table.shard_of(self.hashes)
        indices = np.argsort(shard_ids, kind="stable")
        bounds = ragged.run_bounds(shard_ids[indices])
        return [
            shard_ids[indices[bounds[:-1]]],
            _pack_columns(self.keys, indices, bounds),
            _pack_columns(self.counts, indices, bounds),
        ]


class CountAccumulator:
    """Aggregates packed rows incrementally, so memory scales with distinct keys rather than total occurrences."""

    def __init__(self, num_key_columns: int, num_count_columns: int) -> None:
        self._held = [
            KeyCounts(
                np.empty((num_key_columns, 0), np.uint64),
                np.empty((num_count_columns, 0), np.int64),
            )
        ]

    def add(self, rows: pa.RecordBatch) -> None:
        def unpack_column(name: str) -> np.ndarray:
            template = getattr(self._held[0], name)
            return (
                np.frombuffer(b"".join(rows[name].to_pylist()), template.dtype)
                .reshape(-1, len(template))
                .T.copy()
            )

        self._held.append(KeyCounts(unpack_column("keys"), unpack_column("counts")))
        if sum(map(len, self._held[1:])) > max(ENTRIES_HELD, len(self._held[0])):
            self._held = [self.total()]

    def total(self) -> KeyCounts:
        return KeyCounts.total(self._held)
