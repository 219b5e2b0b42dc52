import struct
import zlib
from collections import defaultdict
from itertools import chain

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_rows
from wardline.llm import jobs
from wardline.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from wardline.llm.tokenizing import TokenizerConfig, get_tokenizer_path


def packed(lengths, capacity, open_windows):
    pieces = (Piece(0, 0, length, b"", length) for length in lengths)
    return [
        ([piece.length for piece in window], is_open)
        for window, is_open in pack_best_fit(pieces, capacity, open_windows)
    ]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == length_by_sequence[piece["sequence_id"]]
        length_by_sequence[piece["sequence_id"]] += piece["length"]
    return list(length_by_sequence.values())


def test_places_piece_in_best_fitting_window():
    assert packed([5, 7, 2], 10, 2) == [([7, 2], True), ([5], True)]


def test_closes_fullest_window_when_piece_does_not_fit():
    assert packed([6, 8, 9, 4], 10, 2) == [([8], False), ([6, 4], False), ([9], True)]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    token_ids, offsets = TokenizerConfig(get_tokenizer_path(name), 2, by_word).encode(
        pa.array(EDGE_CASE_TEXTS)
    )
    for text, start, end in zip(EDGE_CASE_TEXTS, offsets, offsets[1:]):
        assert token_ids[start:end].tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_packs_every_token_exactly_once_with_little_padding(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.PACKING_TOKENIZER))
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in corpus.items()
    }
    pieces = jobs.packed_pieces(spark, corpus_dir).toArrow().to_pylist()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(doc_tokens),
        )
        packed_counts[piece["doc_id"]] += piece["length"]
        piece_tokens = doc_tokens[piece["start"] : packed_counts[piece["doc_id"]]]
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
        )
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 + 2


def test_merges_partial_sequences_across_partitions(spark):
    docs = documents(spark, ["a b c"] * 12).repartition(12)
    assert (
        sequence_lengths(
            pack_documents(docs, jobs.packing_encoding(), capacity=16)
            .toArrow()
            .to_pylist()
        )
        == [16] * 3
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = pack_documents(
        documents(spark, ["a " * 7, "a " * 10]), jobs.packing_encoding(), capacity=16
    )
    unpadded, padded = (
        assemble_sequences(pieces, capacity=16, pad_id=-1).orderBy("n_tokens").collect()
    )
    assert (len(unpadded.input_ids), unpadded.input_ids[-1], unpadded.offsets) == (
        8,
        2,
        [0],
    )
    assert padded.input_ids[10:] == [2, -1, -1, -1, -1, -1]


def test_splits_only_documents_that_exceed_capacity(spark):
    docs = documents(spark, [random_text(seed, seed) for seed in range(60)])
    pieces = (
        pack_documents(docs, jobs.packing_encoding(), capacity=128, open_windows=2)
        .toArrow()
        .to_pylist()
    )
    assert max(sequence_lengths(pieces)) == 128
    assert all(
        piece["length"] == min(128, piece["doc_tokens"] - piece["start"])
        for piece in pieces
    )


def reference_best_fit(pieces, open_windows):
    """Return the closed and open sequences from best-fit packing, each as a list of (length, doc_id, start)."""

    def count_tokens(window):
        return sum(piece[0] for piece in window)

    closed, windows = [], []
    for piece in pieces:
        best_window = max(
            (window for window in windows if count_tokens(window) + piece[0] <= 4096),
            key=count_tokens,
            default=[],
        )
        if not best_window:
            if len(windows) == open_windows and piece[0] < 4096:
                closed.append(
                    windows.pop(windows.index(max(windows, key=count_tokens)))
                )
            windows.append(best_window)
        best_window.append(piece)
        if count_tokens(best_window) == 4096:
            closed.append(windows.pop(windows.index(best_window)))
    return closed, sorted(windows, key=count_tokens, reverse=True)


def test_job_matches_reference_best_fit(spark, large_dir):
    placements = jobs.packed_pieces(spark, large_dir).toArrow().to_pylist()
    sequences = defaultdict(list)
    for piece in sorted(placements, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(
            (piece["length"], piece["doc_id"], piece["start"])
        )
    input_order = {
        row["doc_id"]: index
        for index, row in enumerate(read_rows(large_dir, "documents"))
    }
    pieces = sorted(
        chain(*sequences.values()), key=lambda piece: (input_order[piece[1]], piece[2])
    )
    closed, remaining = reference_best_fit(pieces, 128)
    merged = reference_best_fit(
        sorted(chain(*remaining), key=lambda piece: -piece[0]), len(pieces)
    )
    assert (
        sorted(sequences.values()) == sorted(chain(closed, *merged))
        and len(closed) > 128
    )
