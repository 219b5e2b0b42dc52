from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_matches_sql,
    collect_by_key,
    documents,
    random_text,
    words,
)
from tests.support import make_df, physical_plan, rows, session_settings
from wardline.llm import jobs, jobs_sql, substrings
from wardline.llm.fm_index import FMIndex, WaveletTree
from wardline.llm.substrings import remove_repeated_passages


def reference_substring_dedup(texts, window):
    seen, result = set(), []
    for doc_words in map(words, texts):
        removed = set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        result.append(
            [word for position, word in enumerate(doc_words) if position not in removed]
        )
    return result


def dense_ranks(symbols):
    return np.unique([*symbols, 0], return_inverse=True)[1]


def test_wavelet_tree_ranks_correctly_and_compresses_text():
    text = dense_ranks(np.minimum(np.random.default_rng(0).zipf(1.6, 100_000), 1000))
    tree = WaveletTree(text, np.bincount(text))
    symbols = text[::500]
    positions = np.random.default_rng(1).integers(0, len(text) + 1, (1, 201))
    assert tree.rank(symbols, positions)[0].tolist() == [
        (text[:p] == s).sum() for s, p in zip(symbols, positions[0])
    ]
    assert 8 * tree.nbytes < len(text) * np.log2(text.max())


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.integers(1, 7),
    st.integers(1, 2),
)
@settings(deadline=None)
def test_matching_statistics_match_brute_force_search(symbols, depth, min_occurrences):
    text = dense_ranks(symbols)
    text_list = text.tolist()
    index = FMIndex(text, depth)

    def find_occurrences(end, length):
        pattern = text_list[end - length + 1 : end + 1] if length <= end + 1 else [0]
        return (
            []
            if 0 in pattern
            else [
                i for i in range(len(text_list)) if text_list[i : i + length] == pattern
            ]
        )

    lengths, first_rows = index.matching_statistics(
        text, np.arange(len(text)), min_occurrences
    )
    for end, length in enumerate(lengths):
        assert length == sum(
            len(find_occurrences(end, size)) >= min_occurrences
            for size in range(1, depth + 1)
        )
        if length == depth and min_occurrences == 2:
            assert (
                index.first_position(first_rows[end : end + 1])[0]
                == find_occurrences(end, depth)[0]
            )


def test_substring_dedup_job_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.substring_dedup(spark, corpus_dir), jobs_sql.SUBSTRING_DEDUP, corpus_dir
    )


@pytest.mark.parametrize(
    "window, shard_words, common_anchor",
    [(20, 2000, 3), (7, 500, 10**6), (1, 10**6, 20)],
)
def test_result_is_independent_of_shard_size_and_common_anchor_threshold(
    spark, window, shard_words, common_anchor
):
    shared = random_text("shared", 45)
    texts = [
        f"{random_text(n, n)} {' '.join(words(shared)[n % 9 : 15 + n])} {random_text(-n, 9)}"
        for n in range(40)
    ]
    texts += [random_text(seed, 150, vocabulary=2) for seed in range(6)] + [
        "a " * 21,
        "b c " * 11,
        shared,
        shared,
    ]
    docs = documents(spark, texts).repartition(5)
    result = collect_by_key(
        remove_repeated_passages(
            docs, window, shard_words=shard_words, common_anchor=common_anchor
        )
    )
    assert [
        words(result[key]["text"]) for key in range(len(texts))
    ] == reference_substring_dedup(texts, window)


def test_preserves_whitespace_and_reports_spans_as_character_offsets(spark):
    cleaned = collect_by_key(
        remove_repeated_passages(
            documents(spark, ["a b c", "é\n\na  b\tc  end\n", None]), window=3
        )
    )
    assert [cleaned[key]["text"] for key in range(3)] == ["a b c", "é\n\nend\n", None]
    assert cleaned[1]["removed_spans"] == [{"start": 3, "end": 9}]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (8, "x y"),
        (8, "x y z"),
    )
    assert rows(remove_repeated_passages(docs, 2), "doc_id", "n_removed") == [
        (None, 2),
        (7, 0),
        (7, 0),
        (8, 0),
        (8, 2),
    ]


def test_texts_are_shuffled_once(spark, corpus_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = jobs.substring_dedup(spark, corpus_dir)
        result.collect()
    final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("struct<doc_id:bigint,text:string>") == 1


def test_common_anchors_add_no_extra_text_shuffle(spark):
    texts = [
        f"{random_text(n, 30)} {random_text('shared', 25)} {random_text(n % 4 + 100, 9)} {random_text(-n, 30)}"
        for n in range(1, 13)
    ]
    with (
        patch.object(
            substrings, "_cut_out", wraps=substrings._cut_out
        ) as text_join_spy,
        patch.object(
            substrings, "_single_windows", wraps=substrings._single_windows
        ) as split_spy,
    ):
        cleaned = collect_by_key(
            remove_repeated_passages(
                documents(spark, texts).repartition(3), common_anchor=3
            )
        )
    assert (split_spy.call_count, text_join_spy.call_count) == (1, 1)
    assert [
        words(cleaned[key]["text"]) for key in range(len(texts))
    ] == reference_substring_dedup(texts, 20)


@pytest.mark.parametrize("common_anchor", [3, 10**6])
def test_words_are_removed_only_on_fm_index_match(spark, monkeypatch, common_anchor):
    def search_with_no_matches(passages, window):
        with patch.object(
            FMIndex,
            "matching_statistics",
            lambda _, __, ends, **___: np.zeros((2, len(ends)), int),
        ):
            return substrings._search_shard(passages, window)

    shared = random_text("shared", 1500)
    texts = [shared] * 6 + [
        f"{random_text(n, 30)} {shared[: 200 * n]} {random_text(-n, 30)}"
        for n in range(1, 9)
    ]
    cleaned = collect_by_key(
        remove_repeated_passages(
            documents(spark, texts), shard_words=3000, common_anchor=common_anchor
        )
    )
    assert [
        words(cleaned[key]["text"]) for key in range(len(texts))
    ] == reference_substring_dedup(texts, 20)
    monkeypatch.setattr(substrings, "_search_shard", search_with_no_matches)
    no_match_df = remove_repeated_passages(
        documents(spark, texts), common_anchor=common_anchor
    )
    assert set(rows(no_match_df, "n_removed")) == {(0,)}


def shard(roles, texts):
    location_columns = {
        "doc_key": range(len(texts)),
        "text_key": [0] * len(texts),
        "start": [0] * len(texts),
    }
    return pa.record_batch(
        {
            **location_columns,
            "role": roles,
            "text": [" ".join(words(text)) for text in texts],
        }
    )


def test_passages_sharing_only_an_anchor_are_not_indexed():
    texts = [
        f"{random_text(n, 10)} {random_text('anchor', 7)} {random_text(-n, 10)}"
        for n in [*range(1, 200), 5]
    ]
    with patch.object(substrings, "FMIndex", wraps=FMIndex) as index_spy:
        keys, _, starts, windows = substrings._search_shard(
            shard([substrings.FIRST] * 200, texts), 20
        )
    assert (keys.to_pylist(), list(starts), list(windows)) == ([199], [0], [8])
    assert len(index_spy.call_args.args[0]) == 2 * 28


def test_identical_copies_are_searched_once():
    batch = shard(
        [substrings.SOURCE] + [substrings.COPY] * 300, [random_text("shared", 60)] * 301
    )
    with patch.object(
        FMIndex,
        "matching_statistics",
        autospec=True,
        side_effect=FMIndex.matching_statistics,
    ) as search_spy:
        keys, _, starts, windows = substrings._search_shard(batch, 20)
    assert (keys.to_pylist(), set(starts), set(windows)) == (
        list(range(1, 301)),
        {0},
        {41},
    )
    assert sum(len(call.args[2]) for call in search_spy.call_args_list) <= 4
