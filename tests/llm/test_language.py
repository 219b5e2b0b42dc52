import math
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_key, documents, lower_ascii, read_rows
from tests.support import make_df, rows
from wardline.llm import jobs
from wardline.llm.language import fit_language_identifier, identify_languages
from wardline.llm.segmentation import PieceTrie
from wardline.llm.tokenizing import get_tokenizer_path

TRIE = PieceTrie([b" a", b"ab", b"aba", b"ba", b" abab", b"bbb", "é".encode()])
WORDS = ["ababa", "b", "abbbbaé", "zab"]
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T)


def segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TRIE.pieces)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *suffix_ids]
        for piece_id, piece in prefixes
        for suffix_ids in segmentations(data[len(piece) :])
    ]


def reference_forward(word, piece_ids, log_probs):
    """Compute a word's log-likelihood under each model with a byte-by-byte forward pass, without chunking."""
    data = f" {word}".encode()
    log_alpha = [np.zeros(log_probs.shape[1])]
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(end - 64, 0), end)
            if data[start:end] in piece_ids
        )
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[start] + log_probs[piece_ids[data[start:end]]]
                    for start in starts
                ]
            )
        )
    return log_alpha[-1]


def test_forward_algorithm_sums_over_all_segmentations():
    [(_, lattice)] = TRIE.lattices(pa.array(WORDS))
    for word, actual in zip(WORDS, lattice.log_likelihoods(LOG_PROBS)):
        total = sum(
            np.exp(LOG_PROBS[path].sum(axis=0))
            for path in segmentations(f" {word}".encode())
        )
        assert actual == pytest.approx(np.log(total))


def test_expected_counts_weight_segmentations_by_probability():
    model_ids = np.array([0, 1, 1, 0])
    weights = np.array([3, 1, 2, 5])
    expected = np.zeros(LOG_PROBS.shape)
    for word, model_id, weight in zip(WORDS, model_ids, weights):
        paths = segmentations(f" {word}".encode())
        path_probs = [math.exp(LOG_PROBS[path, model_id].sum()) for path in paths]
        for path, path_prob in zip(paths, path_probs):
            np.add.at(expected[:, model_id], path, weight * path_prob / sum(path_probs))
    [(_, lattice)] = TRIE.lattices(pa.array(WORDS))
    np.testing.assert_allclose(
        lattice.expected_counts(LOG_PROBS, model_ids, weights), expected
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    result = collect_by_key(jobs.language_predictions(spark, data_dir))
    ground_truth = read_rows(data_dir, "documents")
    held_out = [
        row for row in ground_truth if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean([result[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        > 0.97
    )


def test_texts_without_letters_are_undetermined(spark, corpus_dir, corpus):
    for doc_id, row in collect_by_key(
        jobs.language_predictions(spark, corpus_dir)
    ).items():
        has_letter = any(map(str.isalpha, corpus[doc_id] or ""))
        assert row["lang_pred"] in (
            ("de", "en", "es", "fr") if has_letter else ("und",)
        )
        assert 0.25 <= row["score"] <= 1 if has_letter else row["score"] == 0


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    labelled_rows = [
        (1, "the cat sat", "bb"),
        (2, "the cat sat", "aa"),
        (3, "кот сидел", "ru"),
        (4, "кот", None),
    ]
    identifier = fit_language_identifier(
        make_df(spark, "doc_id long, text string, lang string", *labelled_rows),
        get_tokenizer_path(jobs.LANGUAGE_TOKENIZER),
        None,
    )
    texts = ["the cat " * 50, "the cat " * 2000 + "кот сидел " * 9000]
    predictions_df = identify_languages(documents(spark, texts), identifier)
    assert rows(predictions_df, "doc_id", "lang_pred", "lang_score") == [
        (0, "aa", pytest.approx(0.5)),
        (1, "ru", 1.0),
    ]


def test_known_score_is_low_only_for_unseen_languages(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    identifier = fit_language_identifier(
        docs.filter("doc_id % 2 = 0"), get_tokenizer_path(jobs.LANGUAGE_TOKENIZER)
    )
    held_out_df = identify_languages(docs.filter("doc_id % 2 = 1"), identifier)
    assert (
        np.mean(
            [known_score >= 0.5 for (known_score,) in rows(held_out_df, "known_score")]
        )
        > 0.99
    )
    unknown_texts = [
        "кот сидел на ковре и смотрел в окно",
        "今日は天気がいいです",
        "η γάτα κάθεται στο χαλί",
        "12",
        None,
    ]
    assert max(
        rows(
            identify_languages(documents(spark, unknown_texts), identifier),
            "known_score",
        )
    ) < (1e-6,)


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10**6])
def test_chunked_log_likelihoods_match_unchunked_reference(size):
    texts = [
        "abab",
        "ab" * 300,
        "b",
        "".join(np.random.default_rng(0).choice(list("aabbbéz"), 500)),
    ]
    expected = [
        reference_forward(
            text, {piece: n for n, piece in enumerate(TRIE.pieces)}, LOG_PROBS
        )
        for text in texts
    ]
    np.testing.assert_allclose(
        TRIE.log_likelihoods(pa.array(texts), LOG_PROBS, size), expected, rtol=1e-12
    )


def test_job_matches_reference_forward_algorithm(
    spark, corpus_dir, corpus, monkeypatch
):
    captured_models = []
    monkeypatch.setattr(
        jobs,
        "identify_languages",
        lambda *args, **kwargs: captured_models.append(args[1])
        or identify_languages(*args, **kwargs),
    )
    result, (model,) = (
        collect_by_key(jobs.language_predictions(spark, corpus_dir)),
        captured_models,
    )
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(model.trie.pieces)}
    score_word = cache(lambda word: reference_forward(word, piece_ids, model.log_probs))
    for doc_id, text in corpus.items():
        if any(map(str.isalpha, text or "")):
            scores = sum(
                map(
                    score_word, re.findall(r"[^\x00-\x60\x7B-\x7F]+", lower_ascii(text))
                )
            )
            assert result[doc_id]["lang_pred"] == model.languages[scores.argmax()]
            assert result[doc_id]["score"] == pytest.approx(
                np.exp(scores.max() - np.logaddexp.reduce(scores)), abs=1e-4
            )
    unspaced_text = "今日は天気がいいので散歩に行きます" * 3000
    np.testing.assert_allclose(
        model.log_likelihoods(pa.array([unspaced_text]))[0, :-1],
        score_word(unspaced_text),
        rtol=1e-6,
    )


def test_language_count_is_limited_only_by_model_size(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id) AS lang"
    )
    tokenizer_path = get_tokenizer_path(jobs.LANGUAGE_TOKENIZER)
    assert (
        len(fit_language_identifier(docs, tokenizer_path, iterations=0).languages)
        == 600
    )
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_language_identifier(docs, tokenizer_path, max_model_bytes=1 << 20)
