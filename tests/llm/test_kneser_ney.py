import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    lower_ascii,
    random_text,
    words,
)
from wardline.llm import jobs, kneser_ney, ngram_counts
from wardline.llm.hash_arrays import ShardedHashTable
from wardline.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from wardline.llm.ngram_counts import CountAccumulator, KeyCounts, ngram_keys
from wardline.llm.perplexity import score_documents

START, END = 0, 1


def padded_ngrams(text, order):
    padded = [START] * (order - 1) + words(lower_ascii(text)) + [END]
    return list(zip(*(padded[shift:] for shift in range(order))))


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(
            ngram for text in texts for ngram in padded_ngrams(text, order)
        )
        for _ in range(order):
            count_of_counts, discounts, contexts = (
                Counter(counts.values()),
                [0, 0.5, 1, 1.5],
                defaultdict(lambda: [0, 0]),
            )
            if all(count_of_counts[n] for n in range(1, 5)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    n - (n + 1) * y * count_of_counts[n + 1] / count_of_counts[n]
                    for n in (1, 2, 3)
                ]
                discounts = [0, *estimates] if min(estimates) > 0 else discounts
            for ngram, count in counts.items():
                contexts[ngram[:-1]][0] += count
                contexts[ngram[:-1]][1] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, contexts))
            counts = Counter(ngram[1:] for ngram in counts)

    def score(self, text):
        log_prob = 0
        for ngram in padded_ngrams(text, self.order):
            probability = 1 / (len(self.levels[0][0]) + 1)
            for length, (counts, discounts, contexts) in enumerate(self.levels, 1):
                count, (total, discount_mass) = (
                    counts[ngram[-length:]],
                    contexts[ngram[-length:-1]],
                )
                if total:
                    probability = (
                        count - discounts[min(count, 3)] + discount_mass * probability
                    ) / total
            log_prob += math.log10(probability)
        return log_prob


@pytest.mark.parametrize("shards, size", [(5, 5000), (1, 3), (256, 40)])
def test_hash_table_round_trips_counts_and_compares_all_64_key_bits(
    tmp_path, shards, size
):
    rng = np.random.default_rng(0)
    table = ShardedHashTable(tmp_path.as_uri(), shards, 2)
    known_keys, unknown_keys = rng.integers(0, 2**64, (2, size), np.uint64)
    known_keys[:3] = 0, 3 * shards, 2**64 - 1
    counts = np.stack([rng.zipf(1.5, size), rng.integers(0, 2**40, size)])
    for shard in range(shards):
        in_shard = table.shard_of(known_keys) == shard
        table.write_shard(shard, known_keys[in_shard], counts[:, in_shard])
    assert (table.look_up(known_keys) == counts).all() and not table.look_up(
        unknown_keys
    ).any()
    assert not table.look_up(
        (known_keys[:, None] ^ 1 << np.arange(64, dtype=np.uint64)).ravel()
    ).any()


def test_count_accumulator_matches_counter(monkeypatch):
    monkeypatch.setattr(ngram_counts, "ENTRIES_HELD", 50)
    batches = np.random.default_rng(0).integers(0, 9, (40, 2, 30), np.uint64)
    accumulator = CountAccumulator(2, 1)
    for keys in batches:
        packed = KeyCounts(keys, np.ones((1, 30), np.int64)).packed(
            ShardedHashTable("", 3, 1)
        )
        accumulator.add(pa.record_batch(packed, names=["shard", "keys", "counts"]))
    assert dict(
        zip(zip(*accumulator.total().keys), accumulator.total().counts[0])
    ) == Counter(zip(*np.hstack(batches)))


def test_job_matches_reference_model(spark, corpus_dir, corpus):
    train_texts = {
        doc_id: text
        for doc_id, text in corpus.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    reference = ReferenceKneserNey(train_texts.values(), 3)
    counts = Counter(
        token for text in train_texts.values() for token in padded_ngrams(text, 1)
    )
    total = counts.total()
    result = collect_by_key(jobs.language_model_scores(spark, corpus_dir))
    for doc_id, text in corpus.items():
        row, token_counts = result[doc_id], [
            counts[token] for token in padded_ngrams(text, 1)
        ]
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id not in train_texts,
            total,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts)
        )
        assert row["score"] == pytest.approx(reference.score(text), rel=1e-9)


@pytest.mark.parametrize("order", [1, 4])
def test_saved_sharded_model_matches_reference_and_is_normalized(
    spark, tmp_path, order
):
    texts = [random_text(seed, seed % 40, vocabulary=12) for seed in range(200)]
    train_kneser_ney(
        documents(spark, texts[:150]).repartition(3),
        str(tmp_path),
        order,
        shard_bytes=1000,
    )
    model = KneserNeyModel.load(spark, str(tmp_path))
    reference = ReferenceKneserNey(texts[:150], order)
    assert model.shards > 8
    for doc_id, row in collect_by_key(
        score_documents(documents(spark, texts), model)
    ).items():
        assert row["lm_score"] == pytest.approx(
            reference.score(texts[doc_id]), rel=1e-9
        )
    for context in ("", "w1 w2 w3", "never seen w5"):
        continuations = pa.array(
            [
                f"{context} {word}"
                for word in ("", "unknown", *(f"w{n}" for n in range(12)))
            ]
        )
        keys, offsets = ngram_keys(continuations, order)
        assert model.probabilities(model.look_up(keys))[
            offsets[:-1] + 1 + len(words(context))
        ].sum() == pytest.approx(1)
    with pytest.raises(FileExistsError):
        train_kneser_ney(documents(spark, texts), str(tmp_path))


@pytest.mark.parametrize(
    "passes, shuffles", [(1, [11, 11, 2]), (3, [5, 6, 3, 4, 4, 2])]
)
def test_each_pass_shuffles_only_its_own_shards(
    spark, tmp_path, monkeypatch, passes, shuffles
):
    partition_counts = []
    original_store = kneser_ney.stored_in_place_of_shuffles

    def store_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_store(df)

    monkeypatch.setattr(kneser_ney, "stored_in_place_of_shuffles", store_spy)
    docs = documents(spark, ["a b a b", "a b"]).repartition(2)
    model = train_kneser_ney(docs, str(tmp_path), shard_bytes=1, passes=passes)
    assert [summary[:2] for summary in model.summaries] == [
        [8, 3],
        [4, 3],
        [5, 4],
        [8, 5],
    ] and partition_counts == shuffles


def test_scores_all_tokens_of_20mb_document(spark, tmp_path):
    texts = [random_text(seed, 30, vocabulary=5) for seed in range(20)]
    model = train_kneser_ney(documents(spark, texts), str(tmp_path))
    reference = ReferenceKneserNey(texts, 3)
    (row,) = score_documents(
        documents(spark, ["w1 w2 w3 unknownword " * 1_000_000]), model, keep=[]
    ).collect()
    single_score, double_score = (
        reference.score("w1 w2 w3 unknownword " * repeats) for repeats in (1, 2)
    )
    assert (row.n_tokens, row.n_known) == (4_000_001, 3_000_001)
    assert row.lm_score == pytest.approx(
        single_score + 999_999 * (double_score - single_score), rel=1e-9
    )


def test_scores_are_unchanged_when_model_exceeds_max_mapped_entries(spark, tmp_path):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS[:-1],
            *(random_text(seed, 50, vocabulary=20) for seed in range(40)),
        ],
    )
    model = train_kneser_ney(
        docs.filter("doc_id < 40"), str(tmp_path), shard_bytes=4000
    )
    assert collect_by_key(
        score_documents(docs, model, max_mapped_entries=0)
    ) == collect_by_key(score_documents(docs, model))
