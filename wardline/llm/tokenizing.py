"""Encode text as token ids using the vocabulary file of a public tokenizer."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardline.llm import ragged
from wardline.llm.words import WordCache, WordSpans

_WORDS_PER_CALL = 512


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder`` (default: ``TOKENIZER_DIR``). Executors need it at the same path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _decode_strings(strings: pa.Array) -> list[str]:
    encoded = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [string.decode(errors="replace") for string in encoded]


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = _decode_strings(words[start : start + _WORDS_PER_CALL])
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.uint32))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(lengths)


@lru_cache(maxsize=1)
def _memo(path: str) -> WordCache:
    return WordCache(partial(_encode_words, _load_tokenizer(path)), np.uint32)


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a ``tokenizers`` JSON file and the end-of-document token id.

    Set ``by_word`` only if the tokenizer discards whitespace and encodes each word independently. Each distinct word
    is then encoded once and cached, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text encodes to just ``end_id``."""
        if self.by_word:
            words = WordSpans.split(texts)
            ids, lengths = _memo(self.path).look_up(words)
            bounds = ragged.bounds_from_lengths(lengths)[words.bounds]
        else:
            ids_per_text = [
                _load_tokenizer(self.path).encode(text, add_special_tokens=False).ids
                for text in _decode_strings(texts)
            ]
            ids = np.fromiter(chain.from_iterable(ids_per_text), np.uint32)
            bounds = ragged.bounds_from_lengths(
                np.fromiter(map(len, ids_per_text), np.int64)
            )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))
