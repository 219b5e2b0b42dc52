"""Marginalize over all segmentations of words into the subword pieces of a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from wardline.llm import ragged

LATTICE_BYTES = 1 << 17


class PieceTrie:
    """A byte-level trie with vectorized traversal from many start positions. Piece id ``b`` is the byte ``b``."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        prefixes = (
            piece[:length] for piece in self.pieces for length in range(2, len(piece))
        )
        # Pieces get the lowest node ids, so a node is a complete piece if its id is below len(self.pieces).
        nodes = {
            prefix: node
            for node, prefix in enumerate(dict.fromkeys([*self.pieces, *prefixes]))
        }
        transitions = sorted(
            (256 * nodes[prefix[:-1]] + prefix[-1], node)
            for prefix, node in nodes.items()
            if node >= 256
        )
        self._moves, self._targets = np.array(
            [*transitions, (256 * len(nodes), 0)]
        ).T.copy()

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceTrie:
        """Build a trie from a SentencePiece model's non-special pieces, replacing the word marker with a space."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        return cls(
            [
                piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
                for piece in model.id_to_piece(normal_ids)
            ]
        )

    def find(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in ``data`` that is no longer than ``max_lengths[start]``."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        length = 1
        matches = []
        while len(starts):
            terminal = np.flatnonzero(nodes < len(self.pieces))
            matches.append(
                (starts[terminal], np.full(len(terminal), length), nodes[terminal])
            )
            extendable = np.flatnonzero(max_lengths[starts] > length)
            starts = starts[extendable]
            transitions = 256 * nodes[extendable] + data[starts + length]
            positions = np.searchsorted(self._moves, transitions)
            valid = np.flatnonzero(self._moves[positions] == transitions)
            starts = starts[valid]
            nodes = self._targets[positions[valid]]
            length = length + 1
        return tuple(map(np.concatenate, zip(*matches)))

    def lattices(
        self, words: pa.Array, size: int = LATTICE_BYTES
    ) -> Iterator[tuple[slice, Lattice]]:
        """Yield a slice and a lattice for each batch of consecutive words, up to ``size`` bytes per batch.

        Each word is prefixed with a space. A word that exceeds ``size`` gets its own lattice.
        """
        encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        all_sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        for batch_slice in ragged.batch_slices(all_sizes, size):
            sizes = all_sizes[batch_slice]
            data = np.frombuffer(b" " + b" ".join(encoded[batch_slice]), np.uint8)
            yield batch_slice, Lattice.of(
                sizes,
                *self.find(
                    data, np.repeat(sizes, sizes) - ragged.concat_ranges(0, sizes)
                ),
            )

    def log_likelihoods(
        self, words: pa.Array, log_probs: np.ndarray, size: int = LATTICE_BYTES
    ) -> np.ndarray:
        """Compute ``Lattice.log_likelihoods`` for words of any length, processing ``size`` bytes at a time."""
        words = words.cast(pa.large_binary())
        is_oversized = pc.greater_equal(pc.binary_length(words), size)
        lattices = self.lattices(pc.if_else(is_oversized, b"", words), size)
        scores = np.concatenate(
            [lattice.log_likelihoods(log_probs) for _, lattice in lattices]
        )
        for i in pc.indices_nonzero(is_oversized).to_pylist():
            scores[i] = self._in_parts(
                np.frombuffer(b" " + words[i].as_py(), np.uint8), log_probs, size
            )
        return scores

    def _in_parts(
        self, data: np.ndarray, log_probs: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute the log-likelihoods of one long word in chunks.

        Each chunk carries over the forward scores of all earlier nodes from which a piece can extend into it. They are
        added to its lattice as the weights of edges from a virtual start node.
        """
        carry = np.zeros((1, log_probs.shape[1]))
        max_piece_length = max(map(len, self.pieces))
        for start in range(0, len(data), size):
            chunk = data[start - len(carry) + 1 : start + size]
            carry_nodes = np.arange(len(carry))
            starts, lengths, pieces = self.find(
                chunk, len(chunk) - np.arange(len(chunk))
            )
            new_edges = np.stack([starts + 1, lengths, pieces])[
                :, starts + lengths >= len(carry)
            ]
            lattice = Lattice.of(
                [len(chunk) + 1],
                *np.hstack(
                    [
                        [
                            0 * carry_nodes,
                            carry_nodes + 1,
                            len(log_probs) + carry_nodes,
                        ],
                        new_edges,
                    ]
                ),
            )
            carry = lattice.prefix_likelihoods(np.vstack([log_probs, carry]))[
                -max_piece_length:
            ]
        return carry[-1]


def _log_sum_paths(
    sources: np.ndarray,
    targets: np.ndarray,
    pieces: np.ndarray,
    depths: np.ndarray,
    log_probs: np.ndarray,
):
    """Return, for each node and model, the log of the total probability of all paths from a node of depth zero."""
    node_order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )
    ranks = np.empty_like(node_order)
    ranks[node_order] = np.arange(len(depths))
    edge_order = np.sort(ranks[targets] << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    sources = ranks[sources[edge_order]]
    weights = log_probs.take(pieces[edge_order], axis=0)
    edge_bounds = ragged.bounds_from_lengths(
        np.bincount(ranks[targets], minlength=len(depths))
    )
    layer_bounds = ragged.bounds_from_lengths(np.bincount(depths)).tolist()
    log_sums = np.zeros((len(depths), log_probs.shape[1]))
    for start, end in zip(layer_bounds[1:], layer_bounds[2:]):
        edges = slice(edge_bounds[start], edge_bounds[end])
        incoming = log_sums.take(sources[edges], axis=0) + weights[edges]
        log_sums[start:end] = np.logaddexp.reduceat(
            incoming, edge_bounds[start:end] - edges.start
        )
    return log_sums.take(ranks, axis=0)


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with a node at every byte boundary of each segment and an edge for every matching piece.

    A word is split into segments at every boundary that no piece crosses. All segmentations pass through such a
    boundary, so the word's total probability is the product of its segments' totals, which are computed in one
    vectorized pass. Word ``i`` covers segments ``words[i]`` to ``words[i + 1]``. Methods take ``log_probs`` of shape
    (pieces, models) and evaluate all models at once.
    """

    words: np.ndarray
    sizes: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(
        cls,
        word_sizes: Sequence[int],
        starts: np.ndarray,
        lengths: np.ndarray,
        pieces: np.ndarray,
    ) -> Lattice:
        """Build a lattice from the piece matches in a buffer of concatenated words."""
        bounds = ragged.bounds_from_lengths(word_sizes)
        n_opened, n_closed = (
            np.bincount(positions, minlength=bounds[-1] + 1)
            for positions in (starts + 1, starts + lengths)
        )
        split_points = np.flatnonzero(np.cumsum(n_opened - n_closed) == 0)
        sources = starts + ragged.segment_ids(np.diff(split_points))[starts]
        return cls(
            np.searchsorted(split_points, bounds),
            np.diff(split_points),
            sources,
            sources + lengths,
            pieces,
        )

    def _forward(self, log_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward algorithm within each segment and return the per-node scores and per-segment totals."""
        forward = _log_sum_paths(
            self.sources,
            self.targets,
            self.pieces,
            ragged.concat_ranges(0, self.sizes + 1),
            log_probs,
        )
        return forward, forward[np.cumsum(self.sizes + 1) - 1]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations, with shape (words, models)."""
        return ragged.segment_reduce(np.add, self._forward(log_probs)[1], self.words)

    def prefix_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of every prefix in a single-word lattice, with shape (bytes, models)."""
        forward, totals = self._forward(log_probs)
        preceding_totals = np.repeat(
            np.cumsum(totals, axis=0) - totals, self.sizes, axis=0
        )
        return preceding_totals + forward[ragged.concat_ranges(0, self.sizes + 1) > 0]

    def expected_counts(
        self, log_probs: np.ndarray, models: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, with shape (pieces, models).

        Word ``i`` is counted ``weights[i]`` times under model ``models[i]``.
        """
        models, weights = (
            np.repeat(per_word, np.diff(self.words)) for per_word in (models, weights)
        )
        node_segments = ragged.segment_ids(self.sizes + 1)
        depths = ragged.concat_ranges(0, self.sizes + 1)
        edge_segments = node_segments[self.sources]
        flat_indices = self.pieces * log_probs.shape[1] + models[edge_segments]
        flat_log_probs = log_probs.reshape(-1, 1)
        forward = _log_sum_paths(
            self.sources, self.targets, flat_indices, depths, flat_log_probs
        ).ravel()
        backward = _log_sum_paths(
            self.targets,
            self.sources,
            flat_indices,
            self.sizes[node_segments] - depths,
            flat_log_probs,
        ).ravel()
        posteriors = np.exp(
            forward[self.sources]
            + flat_log_probs[flat_indices, 0]
            + backward[self.targets]
            - backward[depths == 0][edge_segments]
        )
        return np.bincount(
            flat_indices, posteriors * weights[edge_segments], log_probs.size
        ).reshape(log_probs.shape)
