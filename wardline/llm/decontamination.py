"""Detect benchmark contamination in documents using SimHash fingerprints of item-sized sliding windows.

A window of each item size slides over every document one word at a time, including partial overlaps at both ends. A
multi-index lookup returns all items whose fingerprint is within a Hamming radius of the window's. Each hit is then
verified by computing the exact item-document similarity for every nearby alignment in a single linear pass.

Items of similar length share a window size and are indexed as windows of that size that together cover the item. This
keeps the number of sizes logarithmic, while a verbatim copy still has a window at distance zero. An edited copy may
fall outside the radius by chance, so several independent fingerprints are used, each with its own index.

Document windows that share no shingle with the benchmark have zero similarity to every item window and are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    log1p,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from wardline.execution import stored
from wardline.llm import ragged
from wardline.llm.columns import passthrough_columns, named
from wardline.llm.hamming import (
    MAX_WINDOW,
    HammingIndex,
    CumulativeBitCounts,
    probability_outside_radius,
)
from wardline.llm.tasks import add_text_columns
from wardline.llm.words import ALPHANUMERIC, WordSpans, hash_tuples, mix64, ngram_slices

POSITIONS_PER_BATCH = 1024
WINDOWS_PER_BATCH = 4096
PREFILTER_BITS = 22

# A short item's lookup tables are as large as a longer one's, so each counts as at least MIN_ITEM_BYTES of a block.
BENCHMARK_BLOCK_BYTES = 1 << 20
MIN_ITEM_BYTES = 512

# Window sizes in shingles, spaced about 25% apart. They are odd so that SimHash bit votes never tie.
WINDOW_SIZES = np.unique(np.geomspace(1, MAX_WINDOW, 26).astype(np.int64) | 1)

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, start: long, end: long, similarity: double>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for a leak: a document span whose cosine similarity to an item is at least ``min_similarity``.

    Similarity is computed on shingle counts weighted by inverse document frequency (IDF) across items, which
    downweights instructions shared by many items. Shingles are identified by 64-bit hashes. ``max_miss`` bounds the
    probability that a window exactly at the similarity threshold falls outside ``radius`` in all of its fingerprints.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    max_miss: float = 0.005

    @property
    def fingerprints(self) -> int:
        """The number of independent fingerprints needed to satisfy ``max_miss`` (four with the defaults)."""
        miss_rate = probability_outside_radius(self.radius, self.min_similarity)
        return (
            math.ceil(math.log(self.max_miss, miss_rate))
            if miss_rate > self.max_miss
            else 1
        )


class _Shingles(NamedTuple):
    """Shingle hashes by starting word. The shingles of text ``i`` are ``hashes[firsts[i]:ends[i]]``."""

    hashes: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> _Shingles:
        words = WordSpans.split(pc.utf8_lower(texts), ALPHANUMERIC)
        starts = words.bounds[:-1]
        return cls(
            hash_tuples(ngram_slices(words.hashes(), size)),
            starts,
            np.maximum(words.bounds[1:] - size + 1, starts),
        )

    def all(self) -> np.ndarray:
        return self.hashes[ragged.concat_ranges(self.firsts, self.ends - self.firsts)]


class _ItemWindows(NamedTuple):
    """Item windows of one size: each window's item and offset within it, plus one Hamming index per fingerprint."""

    items: np.ndarray
    offsets: np.ndarray
    indexes: list[HammingIndex]


def _count_occurrences(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, queries, "right") - np.searchsorted(
        sorted_values, queries
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(0, values), dtype=np.longdouble)


class ItemIndex:
    """Index of fingerprints and weighted shingles for a block of items returned by ``add_shingle_weights``."""

    def __init__(
        self, items: pa.Table, default_weight: float, criteria: LeakCriteria
    ) -> None:
        self._criteria = criteria
        self._ids = items["item_id"].to_pylist()
        self._items = _Shingles.of(
            items["text"].combine_chunks(), criteria.shingle_words
        )
        self._lengths, self._known = self._items.ends - self._items.firsts, np.unique(
            self._items.all()
        )
        shared, weights = (
            field.to_numpy()
            for field in items["shared"].combine_chunks().flatten().flatten()
        )
        self._shared, unique_indices = np.unique(
            shared.view(np.uint64), return_index=True
        )
        self._squared_weights = np.append(weights[unique_indices], default_weight) ** 2

    def _votes(self, hashes: np.ndarray) -> list[CumulativeBitCounts]:
        return [
            CumulativeBitCounts(mix64(hashes + seed))
            for seed in range(self._criteria.fingerprints)
        ]

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(
                (self._known >> 64 - PREFILTER_BITS).view(np.int64),
                minlength=1 << PREFILTER_BITS,
            )
            > 0
        )

    @cached_property
    def stretches(self) -> dict[int, _ItemWindows]:
        """Lookup tables by window size. They are much larger than the items, so each worker builds its own."""
        bit_counts = self._votes(self._items.hashes)
        buckets = np.searchsorted(WINDOW_SIZES, self._lengths, "right") - 1
        by_size = {}
        for bucket in np.unique(buckets[buckets >= 0]):
            size, bucket_items = int(WINDOW_SIZES[bucket]), np.flatnonzero(
                buckets == bucket
            )
            window_counts = -(-self._lengths[bucket_items] // size)
            items = np.repeat(bucket_items, window_counts)
            offsets = np.minimum(
                size * ragged.concat_ranges(0, window_counts),
                self._lengths[items] - size,
            )
            starts = self._items.firsts[items] + offsets
            indexes = [
                HammingIndex(
                    counts.fingerprints(starts, starts + size), self._criteria.radius
                )
                for counts in bit_counts
            ]
            by_size[size] = _ItemWindows(items, offsets, indexes)
        return by_size

    def _hits(self, docs: _Shingles, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (text, item, aligned start shingle) arrays for the index hits of all windows covering ``positions``."""
        text_ids = np.searchsorted(docs.ends, positions, "right")
        max_size = max(self.stretches)
        spans = np.minimum(np.diff(positions, prepend=-2 * max_size), 2 * max_size)
        covered = ragged.concat_ranges(positions + max_size - spans, spans)
        bit_counts = self._votes(docs.hashes.take(covered, mode="clip"))
        gaps = np.where(ragged.run_start_mask(text_ids), max_size, spans)
        for size, (items, offsets, indexes) in self.stretches.items():
            window_counts = np.minimum(gaps, size)
            starts = ragged.concat_ranges(positions - window_counts + 1, window_counts)
            window_text_ids = np.repeat(text_ids, window_counts)
            bounds = np.searchsorted(
                covered,
                np.clip(
                    [starts, starts + size],
                    docs.firsts[window_text_ids],
                    docs.ends[window_text_ids],
                ),
            )
            query_idx, match_idx = np.hstack(
                [
                    index.search(counts.fingerprints(*bounds))
                    for counts, index in zip(bit_counts, indexes)
                ]
            )
            yield np.stack(
                [
                    window_text_ids[query_idx],
                    items[match_idx],
                    starts[query_idx] - offsets[match_idx],
                ]
            )

    def _candidates(self, docs: _Shingles) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, first alignment, last alignment) ranges covering one item length around each hit."""
        positions = np.flatnonzero(
            self._sieve.take((docs.hashes >> 64 - PREFILTER_BITS).view(np.int64))
        )
        in_bounds = np.searchsorted(docs.firsts, positions, "right") > np.searchsorted(
            docs.ends, positions, "right"
        )
        positions = positions[
            in_bounds & (_count_occurrences(self._known, docs.hashes[positions]) > 0)
        ]
        hit_groups = {}
        for start in range(0, len(positions), POSITIONS_PER_BATCH):
            text_ids, items, hit_starts = np.hstack(
                list(self._hits(docs, positions[start : start + POSITIONS_PER_BATCH]))
            )
            for text_id, item, bucket in set(
                zip(
                    text_ids.tolist(),
                    items.tolist(),
                    (hit_starts // self._lengths[items]).tolist(),
                )
            ):
                length = int(self._lengths[item])
                hit_groups.setdefault(
                    (text_id, item, bucket // (WINDOWS_PER_BATCH // length + 4)), []
                ).append(bucket * length)
        for (text_id, item, _), alignments in hit_groups.items():
            yield text_id, item, min(alignments) - self._lengths[item], max(
                alignments
            ) + 2 * self._lengths[item]

    def _squares(self, hashes: np.ndarray) -> np.ndarray:
        return self._squared_weights[
            np.where(
                _count_occurrences(self._shared, hashes),
                np.searchsorted(self._shared, hashes),
                -1,
            )
        ]

    def similarities(self, item: int, doc_hashes: np.ndarray) -> np.ndarray:
        """Return the item's cosine similarity to each same-length window overlapping ``doc_hashes``, left to right.

        Squared norms are updated incrementally from the weight and in-window count of each shingle entering or leaving.
        """
        item_hashes = np.sort(
            self._items.hashes[self._items.firsts[item] : self._items.ends[item]]
        )
        length = len(item_hashes)
        squared_weights = self._squares(doc_hashes)
        keys = np.unique(doc_hashes, return_inverse=True)[1] * (
            len(doc_hashes) + length
        ) + np.arange(len(doc_hashes))
        lower, rank, upper = np.searchsorted(
            np.sort(keys), [keys - length + 1, keys, keys + length]
        )
        starts, ends = np.clip(
            np.arange(1, len(doc_hashes) + length) - [[length], [0]], 0, len(doc_hashes)
        )
        squared_norms = (
            _prefix_sums(squared_weights * (2 * (rank - lower) + 1))[ends]
            - _prefix_sums(squared_weights * (2 * (upper - rank) - 1))[starts]
        )
        products = _prefix_sums(
            squared_weights * _count_occurrences(item_hashes, doc_hashes)
        )
        item_squared_norm = self._squares(item_hashes) @ _count_occurrences(
            item_hashes, item_hashes
        )
        return (
            (
                (products[ends] - products[starts])
                / np.sqrt(squared_norms * item_squared_norm)
            )
            .astype(np.float64)
            .round(12)
        )

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's most similar verified match per item, breaking ties by longest span, then earliest."""
        docs = _Shingles.of(texts, self._criteria.shingle_words)
        best_matches = {}
        for text_id, item, first, last in self._candidates(docs):
            text_start = docs.firsts[text_id]
            text_end = docs.ends[text_id]
            length = self._lengths[item]
            alignments = np.arange(
                max(first, text_start - length + 1), min(last + 1, text_end)
            )
            starts, ends = np.clip(
                [alignments, alignments + length], text_start, text_end
            )
            scores = self.similarities(item, docs.hashes[starts[0] : ends[-1]])[
                alignments - starts[0] + length - 1
            ]
            if (best_score := scores.max()) >= self._criteria.min_similarity:
                best_idx = ((scores == best_score) * (ends - starts)).argmax()
                candidate = (
                    best_score,
                    ends[best_idx]
                    - starts[best_idx]
                    + self._criteria.shingle_words
                    - 1,
                    text_start - starts[best_idx],
                )
                best_matches[text_id, item] = max(
                    candidate, best_matches.get((text_id, item), candidate)
                )
        leaks = [[] for _ in range(len(texts))]
        for (text_id, item), (
            similarity,
            num_words,
            negated_start,
        ) in best_matches.items():
            leaks[text_id].append(
                (self._ids[item], -negated_start, num_words - negated_start, similarity)
            )
        return leaks


def _shingle_hash_lists(texts: pa.Array, size: int) -> list:
    shingles = _Shingles.of(texts, size)
    return [
        pa.ListArray.from_arrays(
            ragged.bounds_from_lengths(shingles.ends - shingles.firsts),
            shingles.all().view(np.int64),
        )
    ]


def add_shingle_weights(
    items: DataFrame, num_items: int, shingle_words: int
) -> DataFrame:
    """Add ``shared`` to ``num_items`` distinct items: the shingles also found in other items, with IDF weights."""
    shingled = add_text_columns(
        items,
        partial(_shingle_hash_lists, size=shingle_words),
        "shingles array<long>",
        ["item_key"],
    )
    shingles = shingled.select(
        "item_key", explode(array_distinct("shingles")).alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle").count().filter("count > 1")
    shared = collect_list(
        struct("shingle", log1p(num_items / col("count")).alias("weight"))
    ).alias("shared")
    return items.join(
        shingles.join(doc_freqs, "shingle").groupBy("item_key").agg(shared),
        "item_key",
        "left",
    )


def _find(texts: pa.Array, index: Broadcast) -> list:
    return [index.value.find(texts)]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    keep: Sequence[str] | None = None,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks``: a sorted array of (item_id, start, end, similarity), one per matched item, in word offsets.

    ``benchmark`` has columns ``item_id`` and ``text``. Matching ignores case and ASCII punctuation. Verbatim copies
    are always found; an edited copy is missed only if every fingerprint of every window falls outside the radius.
    Similarity ties are broken by longest span, then earliest. Texts are never truncated. Documents and items that are
    null or shorter than one shingle match nothing. Items are deduplicated, and duplicate documents get the same
    result. An existing ``leaks`` column is replaced. An empty corpus yields no rows, and an empty benchmark no leaks.

    The benchmark is sized and broadcast in blocks of about ``block_bytes`` of text, whose lookup tables use roughly
    100 times that in worker memory. A single block needs no shuffle. With multiple blocks, the corpus is scanned once
    per block, and only the hits are materialized and then joined back in one join. The result is the same either way.
    """
    typed_items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    )
    distinct_items = typed_items.dropna(subset="text").distinct()
    items = stored(distinct_items.withColumn("item_key", xxhash64("item_id", "text")))
    num_items, total_bytes = items.agg(
        count("*"), F.sum(greatest(octet_length("text"), lit(MIN_ITEM_BYTES)))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    weighted_items = stored(
        add_shingle_weights(items, num_items, criteria.shingle_words)
    )

    def scan_block(df: DataFrame, block: int, passthrough: Sequence[str]) -> DataFrame:
        block_items = weighted_items.filter(
            pmod("item_key", lit(num_blocks)) == block
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(block_items, math.log1p(num_items), criteria)
        )
        return add_text_columns(
            df, partial(_find, index=index), _LEAKS_SCHEMA, passthrough
        )

    passthrough = passthrough_columns(docs, keep, ["leaks"])
    if num_blocks == 1:
        return scan_block(docs, 0, passthrough).withColumn("leaks", sort_array("leaks"))

    digest = sha2(col("text").cast("string"), 256)
    aliases = [f"column_{i}" for i in range(len(passthrough))]
    texts = docs.select("text", digest.alias("digest"))
    hits = [
        stored(scan_block(texts, block, ["digest"]).filter("size(leaks) > 0"))
        for block in range(num_blocks)
    ]
    all_leaks = sort_array(flatten(collect_set("leaks"))).alias("leaks")
    leaks_by_digest = stored(
        reduce(DataFrame.union, hits).groupBy("digest").agg(all_leaks)
    )
    joined = (
        docs.select(digest, *map(named, passthrough))
        .toDF("digest", *aliases)
        .join(leaks_by_digest, "digest", "left")
    )
    return joined.select(*aliases, coalesce("leaks", array())).toDF(
        *passthrough, "leaks"
    )
