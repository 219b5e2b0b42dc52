"""Sharded, memory-mapped sorted arrays that map 64-bit hashes to rows of counts.

A hash modulo the shard count selects its shard, and the high bits of the quotient select a bucket in that shard. Only
the low bits are stored, so a large table needs six bytes per hash with no loss of information. Most rows of counts are
duplicates, so they are dictionary-encoded: each distinct row is stored once and entries hold its code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from wardline.llm import ragged, shared_files
from wardline.llm.words import hash_tuples

BUCKET_ENTRIES = 16


def _split_quotients(
    quotients: np.ndarray, tail_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each quotient into a bucket index, a 16-bit head and a tail, from high bits to low."""
    upper = quotients >> tail_bits
    mask = (1 << tail_bits) - 1
    return (
        (upper >> 16).view(np.int64),
        upper.astype(np.uint16),
        (quotients & mask).astype(np.min_scalar_type(mask)),
    )


class _Shard:
    def __init__(self, uri: str) -> None:
        columns = pa.ipc.open_file(shared_files.memory_map(uri)).get_batch(0).columns
        arrays = (column.values.to_numpy() for column in columns)
        header, self._bounds, self._heads, self._tails, self._codes, self.rows = arrays
        self._tail_bits, self._halvings = header.tolist()

    def codes_of(self, quotients: np.ndarray) -> np.ndarray:
        """Return each quotient's dictionary code, or zero if absent, using a binary search of its bucket's heads."""
        buckets, heads, tails = _split_quotients(quotients, self._tail_bits)
        low = self._bounds.take(buckets).astype(np.int64)
        high = self._bounds[1:].take(buckets).astype(np.int64) - 1
        positions = low.copy()
        for power in reversed(range(self._halvings)):
            probes = np.minimum(positions + (1 << power), high)
            probes *= self._heads.take(probes) <= heads
            np.maximum(positions, probes, out=positions)
        codes = np.zeros(len(positions), self._codes.dtype)
        active = np.flatnonzero(low <= high)
        while len(active):
            cursors = positions[active]
            same_head = self._heads.take(cursors) == heads[active]
            same_tail = self._tails.take(cursors) == tails[active]
            codes[active] = self._codes.take(cursors) * (same_head & same_tail)
            active = active[same_head & ~same_tail & (cursors > low[active])]
            positions[active] -= 1
        return codes


_open_shard = lru_cache(maxsize=16_384)(_Shard)


@dataclass(frozen=True)
class ShardedHashTable:
    """A lookup table, stored in ``folder``, that maps each 64-bit hash to ``width`` counts."""

    folder: str
    shards: int
    width: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes - hashes // self.shards * self.shards).astype(
            np.min_scalar_type(self.shards)
        )

    def _uri(self, shard: int) -> str:
        return f"{self.folder}/{shard:06d}.arrow"

    def write_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write one shard. ``hashes`` must be distinct, and ``counts`` must have shape ``(width, len(hashes))``."""
        order = np.argsort(hashes, kind="stable")
        max_quotient = (2**64 - 1) // self.shards
        tail_bits = max(
            (max_quotient // (len(hashes) // BUCKET_ENTRIES + 1)).bit_length() - 17, 0
        )
        buckets, heads, tails = _split_quotients(
            hashes[order] // self.shards, tail_bits
        )
        bucket_sizes = np.bincount(
            buckets, minlength=(max_quotient >> tail_bits + 16) + 1
        )
        encoded = pa.array(hash_tuples(counts.view(np.uint64))).dictionary_encode()
        codes = encoded.indices.to_numpy() + 1
        rows = np.zeros((len(encoded.dictionary) + 1, self.width), np.int64)
        representatives = np.zeros(len(rows), np.int64)
        representatives[codes] = np.arange(len(codes))
        rows[1:] = counts[:, representatives[1:]].T
        arrays = {
            "sizes": np.array([tail_bits, int(bucket_sizes.max() - 1).bit_length()]),
            "bounds": ragged.bounds_from_lengths(bucket_sizes).astype(np.uint32),
            "heads": np.pad(heads, (0, 1)),
            "tails": np.pad(tails, (0, 1)),
            "codes": np.pad(codes[order].astype(np.min_scalar_type(len(rows))), (0, 1)),
            "rows": rows.ravel().astype(np.min_scalar_type(rows.max())),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )
        with shared_files.create(self._uri(shard)) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts as an array of shape ``(width, len(hashes))``, with zeros for missing hashes."""
        shard_ids = self.shard_of(hashes)
        order = np.argsort(shard_ids, kind="stable")
        quotients = hashes[order] // self.shards
        shard_ids = shard_ids[order]
        counts = np.empty((len(hashes), self.width), np.int64)
        bounds = ragged.run_bounds(shard_ids).tolist()
        for shard_slice in map(slice, bounds, bounds[1:]):
            shard = _open_shard(self._uri(shard_ids[shard_slice.start]))
            counts[shard_slice] = shard.rows.reshape(-1, self.width).take(
                shard.codes_of(quotients[shard_slice]), axis=0
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=0).T
