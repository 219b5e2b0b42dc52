"""A compressed FM-index over a sequence of word ids, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from wardline.llm import ragged

SEPARATOR = 0

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector that supports rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = ragged.bounds_from_lengths(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._before[-1])
        self.nbytes = self._words.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        index = positions >> 6
        return self._before.take(index) + np.bitwise_count(
            self._words.take(index) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A wavelet tree that compresses a sequence to roughly its entropy by giving frequent symbols shorter codes.

    Each level is a single bit vector, with all left children before all right children. Leaves are the last nodes of
    their level, so the next level is simply truncated (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray) -> None:
        self._depths = np.maximum(
            np.ceil(np.log2((len(symbols) + 1) / counts)), 1
        ).astype(np.int8)
        self._paths = np.zeros(len(counts), np.int64)
        self._levels: list[BitVector] = []
        nodes = np.zeros(1, np.int64)
        for level in range(self._depths.max()):
            nodes = np.concatenate([nodes, nodes | 1 << level])
            leaves = np.flatnonzero(self._depths == level + 1)
            nodes, self._paths[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
        paths = self._paths.astype(np.uint32)[symbols]
        for level in range(self._depths.max()):
            is_right = paths & (1 << level) != 0
            self._levels.append(BitVector(is_right))
            next_level_size = counts[self._depths > level + 1].sum()
            paths = np.concatenate(
                [paths.compress(~is_right), paths.compress(is_right)]
            )[:next_level_size]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes
            for part in (*self._levels, self._depths, self._paths, self._leaf_starts)
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self._depths[symbols], kind="stable")
        paths = self._paths[symbols[order]]
        cursors = positions.take(order, axis=1)
        active_starts = np.searchsorted(
            self._depths[symbols[order]], np.arange(len(self._levels)), "right"
        )
        for level, (bits, start) in enumerate(zip(self._levels, active_starts)):
            active = cursors[:, start:]
            ones = bits.rank(active)
            active -= ones
            active += (paths[start:] >> level & 1) * (bits.zeros + ones - active)
        result = np.empty_like(cursors)
        result[:, order] = cursors
        return result

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before ``positions[i, j]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]


def _context_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank the cyclic rotations of ``text`` lexicographically by their first ``depth`` symbols."""
    ranks, prefix_len = text.astype(np.int64), 1
    while prefix_len < depth:
        bits = max(int(ranks.max()).bit_length(), 1)
        next_len = min(depth, prefix_len * (63 // bits))
        keys = ranks
        for offset in range(prefix_len, next_len, prefix_len):
            keys = keys << bits | np.roll(ranks, -min(offset, next_len - prefix_len))
        ranks = np.unique(keys, return_inverse=True)[1]
        prefix_len = next_len
    return ranks


class FMIndex:
    """Counts patterns of up to ``depth`` symbols and locates the first occurrence of repeated ones of length ``depth``.

    ``text`` must contain every symbol from 0 to its maximum and end each passage with ``SEPARATOR``. The text is not
    stored: the index holds its Burrows-Wheeler transform in a wavelet tree, plus one position per repeated pattern.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth, self.size = depth, len(text)
        rows = np.sort(_context_ranks(text, depth) << 32 | np.arange(self.size))
        positions = rows & 0xFFFFFFFF
        is_run_start = ragged.run_start_mask(rows >> 32)
        counts = np.bincount(text)
        self._smaller = ragged.bounds_from_lengths(counts)
        self._transform = WaveletTree(text[positions - 1], counts)
        is_sampled = is_run_start & ~np.append(is_run_start[1:], True)
        self._sampled = BitVector(is_sampled)
        self._samples = positions[is_sampled].astype(np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes
            for part in (self._smaller, self._transform, self._sampled, self._samples)
        )

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, copies: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest substring ending at each of ``ends`` that occurs at least ``copies`` times in the text.

        Matches are capped at ``depth`` and stop at separators; ``query`` must end with a separator. The backward
        searches run in lockstep, each until its range has fewer than ``copies`` rows. Returns the match lengths and
        the first row of each match's range.
        """
        lengths, first_rows = np.zeros((2, len(ends)), np.int64)
        active = np.arange(len(ends))
        ranges = np.repeat([[0], [self.size]], len(ends), axis=1)
        for length in range(1, self.depth + 1):
            symbols = query[ends[active] - length + 1]
            ranges = self._smaller[symbols] + self._transform.rank(symbols, ranges)
            matched = np.flatnonzero(
                (ranges[1] - ranges[0] >= copies) & (symbols != SEPARATOR)
            )
            if not len(matched):
                break
            active = active[matched]
            ranges = ranges.take(matched, axis=1)
            lengths[active], first_rows[active] = length, ranges[0]
        return lengths, first_rows

    def first_position(self, first_rows: np.ndarray) -> np.ndarray:
        """Locate the first occurrence of each repeated pattern of length ``depth``, given its range's first row."""
        return self._samples[self._sampled.rank(first_rows)]
