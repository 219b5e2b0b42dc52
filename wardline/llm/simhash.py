"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Identical fingerprints are deduplicated first, and the rest are split into blocks of bits. Two fingerprints within
Hamming distance ``radius`` differ in at most ``radius`` blocks, so they share a bucket keyed by some combination of the
other blocks. Tasks compare the fingerprints in each bucket and emit a spanning forest instead of all matching pairs.
The same pigeonhole argument splits oversized buckets on their remaining bits. Moderately skewed buckets are
hash-partitioned into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardline.execution import literal_frame, stored
from wardline.llm import ragged
from wardline.llm.bit_slices import LANES, cluster_within_groups
from wardline.llm.columns import IDENTITY_COLUMNS, identity_columns
from wardline.llm.components import connected_components
from wardline.llm.tasks import add_text_columns, map_batches
from wardline.llm.words import SPACE, WordSpans, ngram_slices

SEED = 42
TILE_SIZE = 2048
MAX_TILES = 16

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _xxh64(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), "<u8", len(encoded)
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = WordSpans.split(texts, lower=True)
    starts, shingle_counts = words.windows(shingle_words)
    hashes = _xxh64(
        pc.binary_join_element_wise(
            *ngram_slices(words.strings(), shingle_words), SPACE
        )
    )[starts]
    bin_offsets = 256 * ragged.segment_ids(shingle_counts)
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    fingerprints = np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<u8")
    short_rows = np.flatnonzero((shingle_counts == 0) & (words.counts > 0))
    fingerprints[short_rows] = _xxh64(
        words.joined(words.bounds[short_rows], words.counts[short_rows])
    )
    return [fingerprints.view(np.int64)]


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash of the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on whitespace and ASCII-lowercased. A text with fewer than ``shingle_words`` words is treated as a
    single shingle, and a null or blank text has fingerprint zero.
    """
    return add_text_columns(
        docs,
        partial(_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
        keep,
    )


def _to_signed_int64(masks: Iterable[int]) -> list[int]:
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``radius`` are equal under at least one.

    Larger inputs use more blocks, and so longer keys, until a bucket of unrelated fingerprints fits in ``LANES`` lanes.
    """
    target_key_bits = math.log2(max(n_fingerprints, 1) / LANES)
    n_blocks = radius + 1
    while (
        64 * (n_blocks - radius) / n_blocks < target_key_bits and n_blocks < 2 * radius
    ):
        n_blocks += 1
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    return _to_signed_int64(map(sum, combinations(block_masks, n_blocks - radius)))


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return longer masks such that two fingerprints within ``radius`` that match under ``mask`` match under one."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return _to_signed_int64(
        mask | sum(unmasked_bits[block :: radius + 1]) for block in range(radius + 1)
    )


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return (bucket, fingerprint, tiles) rows, where ``tiles`` is null if the bucket fits in a single tile."""
    masks = lit(bucket_masks(radius, fingerprints_df.count())).cast("array<long>")
    entries_df = fingerprints_df.select(explode(masks).alias("mask"), "fingerprint")
    needs_split = (col("tiles") > MAX_TILES) & (bit_count("mask") < 64 - radius)
    while True:
        entries_df = entries_df.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        tile_counts_df = entries_df.groupBy("mask", "bucket").agg(
            ceil(count("*") / tile_size).alias("tiles")
        )
        skewed_df = stored(tile_counts_df.filter("tiles > 1"))
        bucketed_df = entries_df.join(skewed_df, ["mask", "bucket"], "left")
        splits = [
            (mask, _refine_mask(mask, radius))
            for (mask,) in skewed_df.filter(needs_split)[["mask"]].distinct().collect()
        ]
        if not splits:
            return bucketed_df.drop("mask")
        splits_df = broadcast(
            literal_frame(
                fingerprints_df.sparkSession, splits, "mask long, finer array<long>"
            )
        )
        masks = when(needs_split, col("finer")).otherwise(array("mask"))
        refined_df = bucketed_df.join(splits_df, "mask", "left").select(
            explode(masks).alias("mask"), "fingerprint"
        )
        entries_df = stored(refined_df.distinct())


def _assign_cells(buckets: DataFrame) -> DataFrame:
    """Return (cell, fingerprint) rows. A cell is either a whole bucket or a pair of tiles from a skewed bucket."""
    tile = pmod(xxhash64("fingerprint"), "tiles")
    other_tiles = array_remove(sequence(lit(0), col("tiles") - 1), tile)
    cell = xxhash64("bucket", least(tile, "other"), greatest(tile, "other"))
    return buckets.withColumn("other", explode_outer(other_tiles)).select(
        cell.alias("cell"), "fingerprint"
    )


def _link_cells(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[list[np.ndarray]]:
    def build_edges(cells: np.ndarray, fingerprints: np.ndarray) -> list[np.ndarray]:
        roots = fingerprints[
            cluster_within_groups(
                fingerprints.view(np.uint64), ragged.run_bounds(cells), radius
            )
        ]
        return [fingerprints[roots != fingerprints], roots[roots != fingerprints]]

    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield build_edges(*complete)
    yield build_edges(*pending)


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``root`` to distinct fingerprints: the smallest fingerprint in the same connected component.

    Two fingerprints are linked if their Hamming distance is at most ``radius``. Other columns are passed through.
    Pairwise comparison is limited to groups of about ``2 * tile_size`` fingerprints.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    cells_df = _assign_cells(_assign_buckets(fingerprints_df, radius, tile_size))
    sorted_df = cells_df.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    roots_df = connected_components(
        map_batches(sorted_df, partial(_link_cells, radius=radius), "a long, b long")
    )
    linked_df = fingerprints_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return linked_df.withColumn("root", coalesce("root", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, where ``component_id`` is the component's minimum ``doc_id``.

    Null and blank texts have fingerprint zero and are linked like any other text. Rows that share an id are linked only
    through their fingerprints. A row with a null id still links other rows, and ``component_id`` is null only if every
    id in the component is null. Texts are never truncated. Other columns are ignored, and empty input gives empty
    output.
    """
    fingerprints_df = stored(
        fingerprint_documents(docs, shingle_words, keep=["doc_id"])
    )
    linked_df = link_fingerprints(
        stored(
            fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        ),
        radius,
    )
    component_ids_df = linked_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    return fingerprints_df.join(
        linked_df.join(component_ids_df, "root"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, with null ids sorted last.

    Ties between different texts with the same id are broken by hash, and exact duplicates are reduced to one row. The
    schema is unchanged, and empty input gives empty output.
    """
    fingerprints_df = fingerprint_documents(
        docs.select(*identity_columns(), "text"), shingle_words, keep=IDENTITY_COLUMNS
    )
    min_keys_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*IDENTITY_COLUMNS)).alias("first")
        )
    )
    canonical_keys_df = (
        link_fingerprints(min_keys_df, radius)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    keyed_df = docs.select(*identity_columns(), struct("*").alias("row"))
    return (
        keyed_df.join(stored(canonical_keys_df), list(IDENTITY_COLUMNS), "left_semi")
        .dropDuplicates(list(IDENTITY_COLUMNS))
        .select("row.*")
    )
