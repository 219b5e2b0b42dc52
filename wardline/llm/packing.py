"""Pack documents into fixed-length token sequences using online, bounded-space best-fit bin packing.

Each partition keeps a bounded number of sequences open. A piece is added to the sequence with the tightest fit. If none
has space, a new sequence is opened, closing the fullest one if the limit has been reached. Pieces from sequences still
open at the end of their partitions are repacked together in a second pass, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    shiftright,
    sort_array,
    struct,
)

from wardline.execution import stored
from wardline.llm.tasks import map_batches, split_text_batches
from wardline.llm.tokenizing import TokenizerConfig

ID_BYTES = 4
PARTITIONS_PER_MERGE = 16

_PLACED_PIECES_SCHEMA = """doc_id long, start long, doc_tokens long, ids binary, length long,
    sequence_id long, offset long, leftover boolean"""

# Sequence id layout, from high to low bits: partition id, a one-bit flag for merged leftovers, and a counter.
_MERGED_BIT, _PARTITION_SHIFT = 32, 33


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes
    length: int


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Yield each sequence's pieces, and whether it was still open when the input ended."""
    open_bins: list[tuple[int, int, list[Piece]]] = []
    bin_ids = count()
    for piece in pieces:
        best_idx = bisect_left(open_bins, (piece.length,))
        remaining, bin_id, contents = (
            open_bins.pop(best_idx)
            if best_idx < len(open_bins)
            else (capacity, next(bin_ids), [])
        )
        contents.append(piece)
        if remaining == piece.length:
            yield contents, False
            continue
        if len(open_bins) == open_windows:
            yield open_bins.pop(0)[2], False
        insort(open_bins, (remaining - piece.length, bin_id, contents))
    for _, _, contents in open_bins:
        yield contents, True


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoding: TokenizerConfig, capacity: int
) -> Iterator[Piece]:
    for chunk in split_text_batches(batches):
        ids, bounds = encoding.encode(chunk["text"])
        for doc_id, tokens in zip(
            chunk["doc_id"].to_pylist(),
            np.split(ids.astype("<u4", copy=False), bounds[1:-1]),
        ):
            for start in range(0, len(tokens), capacity):
                piece_tokens = tokens[start : start + capacity]
                yield Piece(
                    doc_id,
                    start,
                    len(tokens),
                    piece_tokens.tobytes(),
                    len(piece_tokens),
                )


def _read_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        yield from map(Piece, *(batch[name].to_pylist() for name in Piece._fields))


def _assign_to_sequences(
    pieces: Iterable[Piece], capacity: int, open_windows: int, merging: bool
) -> Iterator[list]:
    first_id = (
        TaskContext.get().partitionId() << _PARTITION_SHIFT | merging << _MERGED_BIT
    )
    for sequences in batched(
        enumerate(pack_best_fit(pieces, capacity, open_windows), first_id), 128
    ):
        rows = []
        for sequence_id, (sequence_pieces, is_leftover) in sequences:
            offset = 0
            for piece in sequence_pieces:
                rows.append((*piece, sequence_id, offset, is_leftover))
                offset += piece.length
        yield list(zip(*rows))


def pack_documents(
    docs: DataFrame,
    encoding: TokenizerConfig,
    capacity: int = 4096,
    open_windows: int = 128,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Output columns are doc_id, start, doc_tokens, ids, length, sequence_id and offset. ``ids`` holds the token ids as
    little-endian uint32; ``start`` is their position in the document and ``offset`` their position in the sequence.
    Only documents longer than ``capacity`` are split. A first-pass task keeps at most ``open_windows`` sequences open.

    A null or empty text produces one piece containing the end token. Every row is packed, including rows with null or
    duplicate ids. Ties between equally good sequences go to the oldest. Sequence ids are unique but not consecutive,
    and depend on the input partitioning; the first pass is materialized so that executor loss cannot change them
    mid-job. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    pack = partial(_assign_to_sequences, capacity=capacity, open_windows=open_windows)
    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    packed_df = stored(
        map_batches(
            texts_df,
            lambda batches: pack(
                _tokenize_into_pieces(batches, encoding, capacity), merging=False
            ),
            _PLACED_PIECES_SCHEMA,
        )
    )
    leftovers_df = (
        packed_df.filter("leftover")
        .withColumn(
            "merge",
            floor(shiftright("sequence_id", _PARTITION_SHIFT) / PARTITIONS_PER_MERGE),
        )
        .repartition("merge")
        .sortWithinPartitions("merge", desc("length"), "sequence_id", "offset")
    )
    # Allow as many open sequences as a merge group can receive, so short pieces can fill the gaps left by long ones.
    repack = partial(
        pack, open_windows=open_windows * PARTITIONS_PER_MERGE, merging=True
    )
    repacked_df = map_batches(
        leftovers_df,
        lambda batches: repack(_read_pieces(batches)),
        _PLACED_PIECES_SCHEMA,
    )
    return packed_df.filter("NOT leftover").unionByName(repacked_df).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with sequence_id, the piece ``offsets``, ``n_tokens`` and the padded ``input_ids``.

    Sequences are padded to ``capacity``, except those whose length is a power of two.
    """

    def pad_sequences(batches):
        for batch in batches:
            sequences = [
                np.frombuffer(b"".join(parts), "<u4")
                for parts in batch["ids"].to_pylist()
            ]
            lengths = [len(ids) for ids in sequences]
            padded = [
                np.pad(
                    ids.astype(np.int32),
                    (0, 0 if n.bit_count() == 1 else capacity - n),
                    constant_values=pad_id,
                )
                for ids, n in zip(sequences, lengths)
            ]
            yield batch["sequence_id"], batch["offset"], lengths, padded

    grouped_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("part")
    )
    return map_batches(
        grouped_df.select("sequence_id", "part.offset", "part.ids"),
        pad_sequences,
        "sequence_id long, offsets array<long>, n_tokens long, input_ids array<int>",
    )
