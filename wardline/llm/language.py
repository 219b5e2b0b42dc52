"""Language identification using one unigram model per language over a fixed subword vocabulary.

A text's likelihood under a language is marginalized over all segmentations, so the comparison is not biased by any one
tokenization. Pieces never cross word boundaries, so the likelihood factorizes over words and word scores can be cached.

Some language always scores highest, even for a script that none of them uses. A background model with a uniform
distribution over pieces therefore represents all languages not seen in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, pmod, xxhash64

from wardline.execution import stored
from wardline.llm import ragged
from wardline.llm.segmentation import LATTICE_BYTES, PieceTrie
from wardline.llm.tasks import (
    CHUNK_BYTES,
    add_text_columns,
    map_batches,
    split_text_batches,
)
from wardline.llm.words import ALPHABETIC, WordCache, WordSpans

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20
PSEUDO_COUNT = 0.05


def _tokenize(texts: pa.Array) -> WordSpans:
    return WordSpans.split(texts, ALPHABETIC, lower=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language unigram models. ``log_probs`` has one row per trie piece and one column per language."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_probs: np.ndarray

    @property
    def breadth(self) -> int:
        """The batch size divisor that keeps memory usage roughly constant as the number of languages grows."""
        return 1 + len(self.languages) // 8

    @cached_property
    def _models(self) -> np.ndarray:
        return np.pad(
            self.log_probs,
            ((0, 0), (0, 1)),
            constant_values=-math.log(len(self.trie.pieces)),
        )

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = self.trie.log_likelihoods(
            words, self._models, LATTICE_BYTES // self.breadth
        )
        return scores.ravel(), np.full(len(words), self._models.shape[1])

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words, np.float32)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language, with the background model last.

        Texts are split on ASCII non-letters, and A-Z is lowercased.
        """
        words = _tokenize(texts)
        scores, _ = self._memo.look_up(words)
        return ragged.segment_reduce(
            np.add, scores.reshape(-1, self._models.shape[1]), words.bounds
        )

    def predict(self, texts: pa.Array) -> list:
        """Return each text's most likely language and its posteriors against the other languages and the background."""
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            ]
        scores, background_scores = np.hsplit(
            self.log_likelihoods(texts), [len(self.languages)]
        )
        known_posterior = np.exp(
            -np.logaddexp(0, background_scores.ravel() - scores.max(axis=1))
        )
        lang_posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        posteriors = (
            pc.if_else(has_letter, posterior, 0.0)
            for posterior in (lang_posterior, known_posterior)
        )
        return [pc.if_else(has_letter, predictions, UNDETERMINED), *posteriors]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for chunk in split_text_batches(batches, 4 << 20):
        words = _tokenize(chunk["text"]).in_parts(LATTICE_BYTES)
        language_ids = np.repeat(chunk["language"].to_numpy(), words.counts)
        keys = words.hashes() + language_ids.astype(np.uint64)
        sort_indices = np.argsort(keys)
        run_bounds = ragged.run_bounds(keys[sort_indices])
        unique_indices = sort_indices[run_bounds[:-1]]
        yield [
            language_ids[unique_indices],
            words.strings(unique_indices),
            np.diff(run_bounds),
        ]


def _expectation_step(
    batches: Iterable[pa.RecordBatch], trie: PieceTrie, log_probs: np.ndarray
) -> Iterator[list]:
    expected_counts = np.zeros(log_probs.shape)
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        word_counts = batch["count"].to_numpy()
        for indices, lattice in trie.lattices(batch["word"]):
            expected_counts += lattice.expected_counts(
                log_probs, language_ids[indices], word_counts[indices]
            )
    yield [*np.nonzero(expected_counts), expected_counts[expected_counts != 0]]


def fit_language_identifier(
    docs: DataFrame,
    vocabulary: str,
    documents_per_language: int | None = 5000,
    iterations: int = 3,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageIdentifier:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation maximisation, with one Spark job per iteration.

    ``vocabulary`` is a SentencePiece model; only its pieces are used. Languages with more than
    ``documents_per_language`` rows are downsampled by hash to roughly that size; pass None to use all rows. Rows with a
    null language are ignored, and null or empty texts contribute no words. Words longer than ``LATTICE_BYTES`` are
    split into several words for training. The model is sent to every task, so a ``ValueError`` is raised if there are
    more languages than fit in ``max_model_bytes`` (about a thousand by default).
    """
    labelled_df = docs.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    trie = PieceTrie.from_sentencepiece(vocabulary)
    max_languages = max_model_bytes // (8 * len(trie.pieces))
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"the column lang has more values than the {max_languages} that fit in max_model_bytes"
        )
    log_probs = np.full(
        (len(trie.pieces), len(doc_counts)), -math.log(len(trie.pieces))
    )
    if not doc_counts:
        return LanguageIdentifier((), trie, log_probs)

    language_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    if documents_per_language is not None:
        doc_count = array(
            *(lit(n_docs).cast("long") for n_docs in doc_counts.values())
        )[language_id]
        labelled_df = labelled_df.filter(
            pmod(xxhash64("doc_id"), doc_count) < documents_per_language
        )
    partial_counts_df = map_batches(
        labelled_df.select("text", language_id.alias("language")),
        _count_words,
        "language int, word binary, count long",
    )
    word_counts_df = stored(
        partial_counts_df.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        e_step = partial(_expectation_step, trie=trie, log_probs=log_probs)
        expected_df = map_batches(
            word_counts_df, e_step, "piece int, language int, uses double"
        )
        piece_ids, language_ids, expected_counts = (
            expected_df.groupBy("piece", "language").sum("uses").toArrow().columns
        )
        counts = np.full(log_probs.shape, PSEUDO_COUNT)
        counts[
            piece_ids.to_numpy(), language_ids.to_numpy()
        ] += expected_counts.to_numpy()
        log_probs = np.log(counts / counts.sum(axis=0))
    return LanguageIdentifier(tuple(doc_counts), trie, log_probs.astype(np.float32))


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior ``lang_score``, based only on the full text.

    ``known_score`` is the posterior of the predicted language against an unseen language, assuming equal priors.

    The prediction is ``und`` with both scores zero if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Likelihoods are exact for texts and words of any length, and rows are
    scored independently. Existing columns with the output names are overwritten, and empty input gives empty output.
    The model is broadcast and holds one value per piece and language.
    """
    # Broadcast a copy so that the identifier's driver-side word cache is not serialized.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(replace(identifier))
    chunk_bytes = CHUNK_BYTES // identifier.breadth
    schema = "lang_pred string, lang_score double, known_score double"
    return add_text_columns(
        docs,
        lambda texts: model_broadcast.value.predict(texts),
        schema,
        keep,
        chunk_bytes=chunk_bytes,
    )
