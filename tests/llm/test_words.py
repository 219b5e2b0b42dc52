import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, words
from wardline.llm import ragged
from wardline.llm.words import WordCache, WordSpans

TEXTS = st.lists(
    st.none() | st.text("ab \n\x00é😀", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_character_spans_match_regex_tokenizer(texts):
    word_spans = WordSpans.split(pa.array(texts, pa.string()))
    assert word_spans.strings().to_pylist() == [
        word for text in texts for word in words(text)
    ]
    char_spans = word_spans.character_spans(
        np.arange(len(word_spans)), np.arange(len(word_spans)) + 1
    ).to_pylist()
    for text, doc_spans in zip(texts, char_spans, strict=True):
        assert [text[span["start"] : span["end"]] for span in doc_spans] == words(text)


def test_splits_long_words_into_chunks():
    chunks = WordSpans.split(pa.array(["abcdefg hi", None, "jkl"])).in_parts(3)
    assert (chunks.strings().to_pylist(), chunks.counts.tolist()) == (
        ["abc", "def", "g", "hi", "jkl"],
        [4, 0, 1],
    )


def test_hashes_match_only_for_identical_words():
    similar_words = [
        f"{'a' * length}{suffix}"
        for length in range(45)
        for suffix in ("a", "b", "\x00")
    ]
    word_spans = WordSpans.split(
        pa.array([*EDGE_CASE_TEXTS, " ".join(similar_words), "\n".join(similar_words)])
    )
    strings = word_spans.strings().to_pylist()
    hashes = word_spans.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@given(st.lists(TEXTS, max_size=4))
@settings(deadline=None)
def test_word_cache_stays_correct_when_capacity_is_exceeded(batches):
    def encode_words(distinct_words):
        encoded = [word.encode() for word in distinct_words.to_pylist()]
        return np.frombuffer(b"".join(encoded), np.uint8), np.array(
            [len(word) for word in encoded]
        )

    cache = WordCache(encode_words, np.uint8, slots=4, capacity=20)
    for texts in batches:
        values, _ = cache.look_up(WordSpans.split(pa.array(texts, pa.string())))
        assert values.tobytes().decode() == "".join(
            word for text in texts for word in words(text)
        )


def test_true_runs_do_not_cross_sequence_boundaries():
    starts, ends = ragged.true_runs(
        np.array([1, 1, 1, 0, 1], bool), np.array([0, 2, 2, 5])
    )
    assert list(zip(starts, ends)) == [(0, 2), (2, 3), (4, 5)]
