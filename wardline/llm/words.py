"""Vectorized word tokenization and hashing for batches of texts, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardline.llm import ragged

# Lookup tables marking which byte values are part of a word. Bytes of non-ASCII characters always are.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
SPACE = pa.scalar(" ", pa.large_string())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_PADDING = b" " * 8
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_tuples(columns) -> np.ndarray:
    """Compute a row-wise hash over equal-length arrays of unsigned integers."""
    combined = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        combined *= _GOLDEN
        combined ^= combined >> 32
        combined += column
    return mix64(combined)


def ngram_slices(values: np.ndarray, size: int) -> list[np.ndarray]:
    """Return ``size`` shifted slices, where slice ``i`` holds element ``i`` of every n-gram."""
    num_ngrams = max(0, len(values) - size + 1)
    return [values[offset : offset + num_ngrams] for offset in range(size)]


@dataclass(frozen=True)
class WordSpans:
    """Words stored as byte ranges in a shared buffer.

    Text ``i`` starts at byte offset ``origins[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> WordSpans:
        """Tokenize into maximal runs of ``word_bytes``, optionally lowercasing ASCII. Null texts have no words."""
        data, text_offsets = _pack_strings(texts, lower)
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    @classmethod
    def listed(cls, word_lists: pa.ListArray, lower: bool = False) -> WordSpans:
        """Build spans from pre-tokenized texts, each given as a list of words."""
        data, word_offsets = _pack_strings(word_lists.flatten(), lower)
        bounds = ragged.bounds_from_lengths(
            word_lists.value_lengths().fill_null(0).to_numpy()
        )
        return cls(
            data, word_offsets[:-1], word_offsets[1:] - 1, bounds, word_offsets[bounds]
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def in_parts(self, size: int) -> WordSpans:
        """Split words longer than ``size`` bytes into chunks, each treated as a separate word."""
        chunk_counts = (self.ends - self.starts - 1) // size + 1
        if chunk_counts.max(initial=1) == 1:
            return self
        word_indices = ragged.segment_ids(chunk_counts)
        starts = self.starts[word_indices] + size * ragged.concat_ranges(
            0, chunk_counts
        )
        ends = np.minimum(starts + size, self.ends[word_indices])
        return WordSpans(
            self.data,
            starts,
            ends,
            ragged.bounds_from_lengths(chunk_counts)[self.bounds],
            self.origins,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word sliding window within a text, and the window count per text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return ragged.concat_ranges(self.bounds[:-1], window_counts), window_counts

    def strings(self, word_indices: np.ndarray | None = None) -> pa.LargeStringArray:
        """Return the words at ``word_indices`` as strings, or all words by default."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices)
        )

    def joined(
        self, start_indices: np.ndarray, lengths: np.ndarray
    ) -> pa.LargeStringArray:
        """Join each range of words into one space-separated string."""
        word_lists = pa.LargeListArray.from_arrays(
            ragged.bounds_from_lengths(lengths),
            self.strings(ragged.concat_ranges(start_indices, lengths)),
        )
        return pc.binary_join(word_lists, SPACE)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (
            self.ends - self.starts
            if prefix_bytes is None
            else np.minimum(self.ends - self.starts, prefix_bytes)
        )
        hashes = mix64(
            (lanes[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
            + lengths.view(np.uint64) * _GOLDEN
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            lane = lanes[self.starts[pending_indices] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ lane)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending_indices.tolist(),
            self.starts[pending_indices].tolist(),
            lengths[pending_indices].tolist(),
        ):
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def character_spans(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted word ranges to a list of (start, end) character offsets per text, relative to that text."""
        text_indices = self.text_of(start_indices)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                self.origins[text_indices],
                self.starts[start_indices],
                self.ends[end_indices - 1],
            ]
        )
        text_start, span_start, span_end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        spans = pa.StructArray.from_arrays(
            [span_start - text_start, span_end - text_start], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(start_indices, self.bounds), spans
        )


def _pack_strings(strings: pa.Array, lower: bool) -> tuple[bytes, np.ndarray]:
    """Pack strings into a space-padded buffer and return it with their byte offsets, plus a final sentinel offset."""
    byte_strings = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    data = b" ".join([b"", *byte_strings, _PADDING])
    offsets = 1 + ragged.bounds_from_lengths(
        np.fromiter(map(len, byte_strings), np.int64, len(byte_strings)) + 1
    )
    return data.lower() if lower else data, offsets


class WordCache:
    """Bounded-memory cache mapping recently seen words to short arrays.

    ``compute_fn`` takes distinct words and returns their concatenated arrays and the length of each. Entries are keyed
    by the word's 64-bit hash alone. The cache is cleared once it holds ``capacity`` values.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        dtype: type,
        slots: int = 1 << 22,
        capacity: int = 1 << 23,
    ) -> None:
        self._compute = compute_fn
        self._entries = np.zeros(
            slots, [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self._values = np.empty(capacity, dtype)
        self._capacity = capacity
        self._used = 0

    def look_up(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated arrays for all words and the length of each, computing any cache misses."""
        if self._used >= self._capacity:
            self._entries.fill(0)
            self._values = np.empty(self._capacity, self._values.dtype)
            self._used = 0
        hashes = words.hashes()
        slots = (hashes % len(self._entries)).view(np.int64)
        entries = self._entries.take(slots)
        miss_indices = np.flatnonzero(entries["hash"] != hashes)
        if len(miss_indices):
            unique_hashes, inverse = np.unique(
                hashes[miss_indices], return_inverse=True
            )
            unique_indices = np.empty(len(unique_hashes), np.int64)
            unique_indices[inverse] = miss_indices
            new_entries = self._add(
                unique_hashes, *self._compute(words.strings(unique_indices))
            )
            self._entries.put(slots[unique_indices], new_entries)
            entries.put(miss_indices, new_entries.take(inverse))
        lengths = entries["length"].astype(np.int64)
        return (
            self._values.take(ragged.concat_ranges(entries["start"], lengths)),
            lengths,
        )

    def _add(
        self, hashes: np.ndarray, values: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        start, self._used = self._used, self._used + len(values)
        if self._used > len(self._values):
            self._values = np.concatenate(
                [self._values[:start], values], dtype=self._values.dtype
            )
        else:
            self._values[start : self._used] = values
        new_entries = np.empty(len(hashes), self._entries.dtype)
        new_entries["hash"], new_entries["start"], new_entries["length"] = (
            hashes,
            start + ragged.bounds_from_lengths(lengths)[:-1],
            lengths,
        )
        return new_entries
