"""Sliding-window SimHash fingerprints and multi-index hashing for Hamming radius search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from wardline.llm import ragged

BLOCKS, BLOCK_BITS = 4, 16
MAX_WINDOW = 255
CANDIDATES_PER_BATCH = 1 << 18


def probability_outside_radius(radius: int, cosine: float) -> float:
    """Return the probability that fingerprints differ in more than ``radius`` bits at the given cosine similarity."""
    bits = BLOCKS * BLOCK_BITS
    p_flip = math.acos(cosine) / math.pi
    return sum(
        math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
        for n in range(radius + 1, bits + 1)
    )


class CumulativeBitCounts:
    """Per-bit prefix sums over an array of hashes, packed as eight counters per integer.

    The counters overflow, but differences between prefix sums remain correct for windows up to ``MAX_WINDOW``.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._votes = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=self._votes[1:],
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the SimHash (strict bitwise majority) of each window of up to ``MAX_WINDOW`` hashes."""
        counts = (
            self._votes.take(ends, axis=0) - self._votes.take(starts, axis=0)
        ).view(np.uint8)
        return np.packbits(
            counts > ((ends - starts) // 2).astype(np.uint8)[:, None]
        ).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius using multi-index hashing (Norouzi et al., 2012).

    A match differs from the query by at most ``radius // BLOCKS`` bits in at least one block. Each fingerprint is
    indexed under every block value within that distance (697 per block at radius 15), so a query reads one bucket per
    block and compares only the fingerprints in those buckets.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << BLOCK_BITS)) <= radius // BLOCKS
        ).astype(np.uint16)
        indices = np.arange(
            len(fingerprints), dtype=np.min_scalar_type(len(fingerprints))
        ).repeat(len(masks))
        tables = [
            (block[:, None] ^ masks).ravel()
            for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
        ]
        self._entries = np.concatenate(
            [indices[np.argsort(keys, kind="stable")] for keys in tables]
        )
        sizes = np.concatenate(
            [np.bincount(keys, minlength=1 << BLOCK_BITS) for keys in tables]
        )
        self._bounds = ragged.bounds_from_lengths(sizes).astype(np.int32)

    def candidates(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs as (query indices, fingerprint indices), in batches of bounded size."""
        keys = queries.view(np.uint16).reshape(-1, BLOCKS) + (
            np.arange(BLOCKS) << BLOCK_BITS
        )
        starts = self._bounds.take(keys)
        sizes = self._bounds.take(keys + 1) - starts
        candidate_counts = sizes.sum(axis=1)
        for batch in ragged.batch_slices(candidate_counts, CANDIDATES_PER_BATCH):
            positions = ragged.concat_ranges(
                starts[batch].ravel(), sizes[batch].ravel()
            )
            yield batch.start + ragged.segment_ids(
                candidate_counts[batch]
            ), self._entries.take(positions)

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs are not deduplicated."""
        pairs = [np.empty((2, 0), np.int64)]
        for query_idx, candidate_idx in self.candidates(queries):
            is_match = (
                np.bitwise_count(
                    queries.take(query_idx) ^ self._fingerprints.take(candidate_idx)
                )
                <= self._radius
            )
            pairs.append([query_idx[is_match], candidate_idx[is_match]])
        return np.hstack(pairs)
