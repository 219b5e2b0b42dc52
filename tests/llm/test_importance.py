import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_text,
    read_rows,
)
from tests.support import make_df, rows
from wardline.llm import importance, jobs
from wardline.llm.bit_planes import SignedPlanes, count_planes
from wardline.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    fit_importance,
    resample_documents,
    add_importance_weights,
)


def reference_feature_buckets(text, max_ngram_size=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    ngrams = (
        words[start : start + size]
        for size in range(1, max_ngram_size + 1)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def noise(doc_id, seed):
    hash_value = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


@pytest.mark.parametrize(
    "lowest, highest", [(-9000, 9000), (-8, 8), (-1, 0), (0, 0), (1, 2**40)]
)
def test_bit_plane_sums_are_exact(lowest, highest):
    rng = np.random.default_rng(0)
    values = rng.integers(lowest, highest, 10_000, endpoint=True)
    doc_indices = 2 * rng.integers(0, 300, 50_000)
    buckets = -rng.zipf(1.2, 50_000) % 10_000
    expected = np.zeros(600, np.int64)
    np.add.at(expected, doc_indices, values[buckets])
    assert (
        SignedPlanes(values).totals(doc_indices, buckets, 600).tolist()
        == expected.tolist()
    )


def test_count_planes_encodes_counts_in_binary():
    planes = count_planes(np.full(6, 3), np.array([65, 65, 0, 65, 65, 65]), lanes=2)
    assert [
        (power, list(doc_indices), bits.tolist()) for power, doc_indices, bits in planes
    ] == [
        (0, [3], [[1, 2]]),
        (2, [3], [[0, 2]]),
    ]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_are_crc32_hashes_of_word_ngrams(monkeypatch, longest):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", 1000)
    texts = [*EDGE_CASE_TEXTS, " ".join("Zé"[size % 2] * size for size in range(1, 70))]
    featurizer = HashedNgrams(longest)
    actual = Counter(
        pair
        for batch in featurizer.of(featurizer.split(pa.array(texts)))
        for pair in zip(*batch)
    )
    assert actual == Counter(
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in reference_feature_buckets(text, longest)
    )


def test_job_matches_reference_implementation(spark, corpus_dir, corpus):
    features = {
        doc_id: reference_feature_buckets(text) for doc_id, text in corpus.items()
    }
    corpus_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket
        for item in read_rows(corpus_dir, "benchmark")
        for bucket in reference_feature_buckets(item["text"])
    )
    totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1) * totals[0] / ((n + 1) * totals[1])
        for bucket, n in corpus_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    weights = {
        doc_id: sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        for doc_id, buckets in features.items()
    }
    scores = {
        doc_id: weight + noise(doc_id, 2024) for doc_id, weight in weights.items()
    }
    eligible = sorted(
        (-scores[doc_id], doc_id)
        for doc_id, buckets in features.items()
        if len(buckets) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(eligible[: len(eligible) // 10], 1)
    }
    expected = [
        (
            doc_id,
            len(features[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in sorted(corpus)
    ]
    result_df = jobs.importance_sample(spark, corpus_dir)
    assert rows(result_df) == expected and {dtype for _, dtype in result_df.dtypes} == {
        "bigint"
    }


def test_resampling_favors_documents_similar_to_target(spark):
    docs = documents(
        spark,
        [random_text(n, 60, vocabulary=5000 if n % 10 else 50) for n in range(1000)],
    )
    model = fit_importance(
        docs,
        documents(spark, [random_text("target", 50_000, vocabulary=50)]),
        HashedNgrams(2),
    )
    sampled_rows = rows(
        resample_documents(docs, model, percent=5).filter("rank IS NOT NULL"), "doc_id"
    )
    assert (
        len(sampled_rows) == 50
        and sum(doc_id % 10 == 0 for (doc_id,) in sampled_rows) > 25
    )


def test_resampling_breaks_ties_by_lowest_id_and_ranks_duplicates_separately(spark):
    log_ratios = np.zeros(10_000, np.int64)
    texts = {9: "nine", None: "none", 4: "four"}
    for doc_id, word in texts.items():
        log_ratios[reference_feature_buckets(word)] = -noise(doc_id or "", 0)
    docs = make_df(
        spark, "doc_id long, text string", *texts.items(), (9, "nine"), (5, None)
    )
    resampled_df = resample_documents(
        docs, ImportanceModel(HashedNgrams(), log_ratios), percent=99, min_words=1
    )
    expected = [
        (None, 0, None),
        (4, 0, 1),
        (5, noise(5, 0), None),
        (9, 0, 2),
        (9, 0, 3),
    ]
    assert rows(resampled_df, "doc_id", "score", "rank") == expected


def test_20mb_text_is_weighted_without_truncation(spark):
    log_ratios = np.zeros(10_000, np.int64)
    log_ratios[reference_feature_buckets("filler last")] = -3, -4
    docs = documents(spark, ["filler " * 3_000_000 + "last"])
    assert rows(
        add_importance_weights(
            docs, ImportanceModel(HashedNgrams(), log_ratios), keep=[]
        )
    ) == [(3_000_001, 3_000_001, -4)]


def test_loaded_model_matches_fitted_model_on_new_documents(spark, tmp_path):
    def make_docs(*texts):
        return make_df(spark, "doc_id long, text string", *enumerate(texts))

    model = fit_importance(
        make_docs("buy now " * 50, "prime numbers"),
        make_docs("prime numbers " * 9),
        HashedNgrams(2, 257),
    )
    model.save(spark, f"{tmp_path}/model.json")
    new_docs = make_docs("Prime numbers!", "buy now", None)
    loaded_model = ImportanceModel.load(spark, f"{tmp_path}/model.json")
    on_target, off_target, empty = weighted_rows = rows(
        add_importance_weights(new_docs, loaded_model)
    )
    assert (
        weighted_rows == rows(add_importance_weights(new_docs, model))
        and on_target[-1] > empty[-1] > off_target[-1]
    )
    with pytest.raises(ValueError, match="each bucket"):
        ImportanceModel(HashedNgrams(), model.gains)
