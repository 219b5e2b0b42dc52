import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_key, documents, random_text, read_rows, words
from tests.support import make_df
from wardline.llm import decontamination, jobs
from wardline.llm.decontamination import (
    WINDOWS_PER_BATCH,
    ItemIndex,
    LeakCriteria,
    find_leaks,
)
from wardline.llm.hamming import HammingIndex


def benchmark(spark, texts):
    return make_df(spark, "item_id long, text string", *enumerate(texts))


def shingles(text):
    return Counter(zip(*(words(text)[shift:] for shift in range(5))))


@pytest.mark.parametrize("radius", [0, 3, 6, 11, 12, 15, 23])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(
            1 << int(bit)
            for bit in rng.choice(64, n % max(14, radius + 3), replace=False)
        )
        for n in range(3000)
    ]
    probes = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == set(
        zip(*expected)
    )


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [normalize(item["text"]) for item in read_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = collect_by_key(jobs.benchmark_leaks(spark, data_dir))
    assert (
        exact_match_ids
        and {doc_id for doc_id, row in result.items() if row["similarity"] == 1}
        == exact_match_ids
    )
    assert (
        sum(row["contaminated"] for row in result.values()) <= len(exact_match_ids) + 2
    )


def test_finds_exact_matches_at_any_length_and_offset(spark):
    items = [
        random_text(f"item{length}", length) for length in (*range(5, 70), 300, 900)
    ]
    offsets = [(0, WINDOWS_PER_BATCH - n % 40, 17)[n % 3] for n in range(len(items))]
    reformatted_items = [item.upper().replace(" ", ", ") for item in items]
    texts = [
        f"{random_text(n, offset)} {reformatted_items[n]} {random_text(-n, n % 2)}"
        for n, offset in enumerate(offsets)
    ]
    result = collect_by_key(
        find_leaks(
            documents(spark, texts), benchmark(spark, [*items, "too short", None])
        )
    )
    for n, (item, offset) in enumerate(zip(items, offsets)):
        assert result[n]["leaks"] == [
            {
                "item_id": n,
                "start": offset,
                "end": offset + len(words(item)),
                "similarity": 1.0,
            }
        ]


def max_cosine_similarity(item, text):
    item_shingles = shingles(item)
    text_words = words(text)
    length = len(words(item))
    windows = (
        shingles(" ".join(text_words[max(end - length, 0) : end]))
        for end in range(len(text_words) + length)
    )
    return max(
        sum(n * item_shingles[shingle] for shingle, n in window.items())
        / math.hypot(*window.values())
        for window in windows
        if window
    ) / math.hypot(*item_shingles.values())


def test_edited_item_detection_matches_brute_force(spark):
    items = [random_text(f"item{n}", 25 + n % 36) for n in range(300)]
    texts = []
    for n, item in enumerate(items):
        edited = words(item)
        for position in np.random.default_rng(n).choice(
            len(edited), 1 + n % 2, replace=False
        ):
            edited[position] = ("edited", "", f"{edited[position]} added")[n // 100]
        texts.append(
            " ".join(
                [
                    random_text(n, n % 7 * 10),
                    *edited,
                    random_text(f"end{n}", n % 5 * 10),
                ]
            )
        )
    cosines = {
        n: round(max_cosine_similarity(item, texts[n]), 12)
        for n, item in enumerate(items)
    }
    expected = {n: cosine for n, cosine in cosines.items() if cosine >= 0.8}
    result = collect_by_key(
        find_leaks(documents(spark, texts), benchmark(spark, items))
    )
    assert sum(cosine < 0.85 for cosine in expected.values()) > 50
    assert {
        n: leak["similarity"] for n, row in result.items() for leak in row["leaks"]
    } == pytest.approx(expected)


@pytest.mark.parametrize("part", [slice(36), slice(14, None), slice(7, 43)])
def test_finds_partial_item_in_text_shorter_than_window(spark, part):
    item = random_text("item", 50)
    [row] = find_leaks(
        documents(spark, [" ".join(words(item)[part])]), benchmark(spark, [item])
    ).collect()
    assert [leak.similarity for leak in row.leaks] == [
        pytest.approx(math.sqrt(32 / 46))
    ]


def test_weighted_similarity_is_exact_regardless_of_block_count(spark):
    instructions = random_text("instructions", 30)
    items = [f"{instructions} {random_text(f'item{n}', 50)}" for n in range(20)]
    edited = [
        " ".join(
            "edited" if position == 45 else word
            for position, word in enumerate(words(item))
        )
        for item in items
    ]
    halves = [" ".join(words(items[0])[:50]), " ".join(words(items[0])[50:])]
    docs = documents(
        spark, [*edited, *halves, f"{instructions} {random_text('other', 50)}"]
    )
    result = collect_by_key(find_leaks(docs, benchmark(spark, items)))
    assert result == collect_by_key(
        find_leaks(docs, benchmark(spark, items), block_bytes=4000)
    )

    doc_frequency = Counter(shingle for item in items for shingle in shingles(item))
    flagged_ids = [doc_id for doc_id, row in result.items() if row["leaks"]]
    assert len(flagged_ids) >= 18 and max(flagged_ids) < len(items)
    for doc_id in flagged_ids:
        item_weights, doc_weights = (
            {
                shingle: n * math.log1p(20 / max(doc_frequency[shingle], 1))
                for shingle, n in shingles(text).items()
            }
            for text in (items[doc_id], edited[doc_id])
        )
        dot_product = sum(
            weight * doc_weights.get(shingle, 0)
            for shingle, weight in item_weights.items()
        )
        cosine = pytest.approx(
            dot_product
            / math.hypot(*item_weights.values())
            / math.hypot(*doc_weights.values())
        )
        assert [
            (leak["item_id"], leak["similarity"]) for leak in result[doc_id]["leaks"]
        ] == [(doc_id, cosine)]


def build_item_index(items):
    shared_shingles = pa.nulls(
        len(items), pa.list_(pa.struct({"shingle": pa.int64(), "weight": pa.float64()}))
    )
    return ItemIndex(
        pa.table(
            {"item_id": range(len(items)), "text": items, "shared": shared_shingles}
        ),
        1.0,
        LeakCriteria(),
    )


def test_default_search_relies_on_selective_hamming_index(monkeypatch):
    items = [random_text(f"item{n}", 50) for n in range(200)]
    index = build_item_index(items)
    texts = pa.array([items[0], " ".join(words(items[1])[:40]), f"a {items[2]} b"])
    assert [[leak[0] for leak in leaks] for leaks in index.find(texts)] == [
        [0],
        [1],
        [2],
    ]
    (item_spans,) = index.stretches.values()
    probes = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    num_candidates = sum(
        len(candidates) for _, candidates in item_spans.indexes[0].candidates(probes)
    )
    assert len(item_spans.indexes) == 4 and num_candidates < 0.05 * len(probes) * len(
        item_spans.items
    )
    monkeypatch.setattr(HammingIndex, "candidates", lambda *_: [])
    assert index.find(texts) == [[], [], []]


@pytest.mark.parametrize("length", [30, 60, 300, 2000])
def test_finds_items_of_any_length_just_above_threshold(length):
    items = [random_text(f"item{n}", length) for n in range(40)]
    texts = []
    num_edits = (length - 4) // 26
    for n, item in enumerate(items):
        edit_positions = 4 + 5 * np.random.default_rng(n).choice(
            (length - 8) // 5, num_edits, replace=False
        )
        edited = [
            "edited" if position in edit_positions else word
            for position, word in enumerate(words(item))
        ]
        texts.append(" ".join([random_text(n, 30), *edited, random_text(-n, 30)]))
    cosine = 1 - 5 * num_edits / (length - 4)
    actual = [
        [(leak[0], leak[-1]) for leak in leaks]
        for leaks in build_item_index(items).find(pa.array(texts))
    ]
    assert 0.8 <= cosine < 0.85 and actual == [
        [(n, pytest.approx(cosine))] for n in range(40)
    ]


def test_sliding_window_matches_brute_force_on_repeated_shingles():
    items = [random_text(n, 30, vocabulary=2) + " ha" * 20 for n in range(10)]
    texts = [
        f"{random_text(-n, 9, 2)} {item[6:]} ha ha ha {random_text(n, n, 2)}"
        for n, item in enumerate(items)
    ]
    for n, leaks in enumerate(build_item_index(items).find(pa.array(texts))):
        assert n in [leak[0] for leak in leaks]
        assert [leak[-1] for leak in leaks] == pytest.approx(
            [max_cosine_similarity(items[leak[0]], texts[n]) for leak in leaks]
        )


@pytest.mark.parametrize(
    "item, times",
    [(random_text("long", 20_000), 1), ("ha ho " * 500, 100)],
    ids=["long", "repetitive"],
)
def test_verification_cost_is_linear_in_text_length(monkeypatch, item, times):
    index, scan_sizes = build_item_index([item]), []
    original_similarities = index.similarities
    monkeypatch.setattr(
        index,
        "similarities",
        lambda *args: scan_sizes.append(len(args[1])) or original_similarities(*args),
    )
    assert index.find(pa.array([f"{item} " * times])) == [[(0, 0, len(words(item)), 1)]]
    assert sum(scan_sizes) < 3 * times * len(words(item))


def test_finds_item_at_end_of_20mb_text():
    item = random_text("item", 40)
    assert build_item_index([item]).find(pa.array(["filler " * 3_000_000 + item])) == [
        [(0, 3_000_000, 3_000_040, 1)]
    ]


def test_multi_block_benchmark_does_not_materialize_corpus(spark, monkeypatch):
    materialized_dfs = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: materialized_dfs.append(original_stored(df)) or materialized_dfs[-1],
    )
    items = [random_text(f"item{n}", 30) for n in range(6)]
    docs = documents(
        spark, [f"corpus {items[0]} {items[5]} {items[3]}"] * 2 + ["corpus", None]
    )
    result = collect_by_key(find_leaks(docs, benchmark(spark, items), block_bytes=1024))
    assert [[leak["item_id"] for leak in result[n]["leaks"]] for n in range(4)] == [
        [0, 3, 5],
        [0, 3, 5],
        [],
        [],
    ]
    assert len(materialized_dfs) > 3 and not any(
        "corpus" in str(df.collect()) for df in materialized_dfs
    )
