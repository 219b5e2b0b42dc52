import re
import zlib
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_key,
    documents,
    lower_ascii,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import make_df, roc_area
from wardline.llm import jobs
from wardline.llm.crf import SpanTagger, forward_backward, word_features
from wardline.llm.toxicity import (
    fit_toxicity_model,
    sample_labelled_documents,
    score_toxicity,
    tag_from_document_labels,
)
from wardline.llm.words import WordSpans


@pytest.mark.parametrize("cohesion", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(cohesion):
    rng = np.random.default_rng(0)
    bounds = np.cumsum([0, *rng.integers(0, 11, 60)])
    emissions = rng.normal(-1, 2, bounds[-1])
    expected, expected_pairs, log_partition = [], 0, 0
    for doc_emissions in np.split(emissions, bounds[1:-1]):
        taggings = np.array(list(product((0, 1), repeat=len(doc_emissions))))
        adjacent_pairs = (taggings[:, 1:] * taggings[:, :-1]).sum(axis=1)
        weights = np.exp(taggings @ doc_emissions + cohesion * adjacent_pairs)
        expected.extend(weights @ taggings / weights.sum())
        expected_pairs = expected_pairs + weights @ adjacent_pairs / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    marginals, *totals = forward_backward(emissions, bounds, cohesion)
    assert marginals == pytest.approx(expected) and totals == pytest.approx(
        [expected_pairs, log_partition]
    )


def test_evidence_propagates_along_long_chain_with_high_cohesion():
    emissions = np.full(1001, -12.0)
    emissions[[0, -1]] = 0
    transfer_matrices = [
        np.array([[1, np.exp(score)], [1, np.exp(score + 12)]]) for score in emissions
    ]
    outside, inside = reduce(np.matmul, transfer_matrices[:501])[0] * reduce(
        np.matmul, transfer_matrices[501:]
    ).sum(axis=1)
    marginals, *_ = forward_backward(emissions, np.array([0, 1001]), 12.0)
    assert (
        marginals[500] == pytest.approx(inside / (inside + outside))
        and marginals[500] > 0.5
    )


def test_tagger_uses_context_words():
    # Synthetic sentences in which "rat" is an insult only after "you".
    texts = [
        f"{random_text(n, 4, 30)} {('you', 'the')[n % 2]} rat {random_text(-n, 4, 30)}"
        for n in range(200)
    ]
    tagger = SpanTagger.fit(WordSpans.split(pa.array(texts)), np.arange(2000) % 20 == 5)
    marginals = tagger.marginals(
        WordSpans.split(pa.array(["w1 you rat w2", "w1 the rat w2"]))
    )
    assert (marginals > 0.5).tolist() == [False, False, True, False] + [False] * 4


def test_learns_toxic_spans_from_document_labels(spark):
    # The insults are made up. One toxic text has many near-duplicates whose other words are benign.
    toxic_texts = [
        f"{random_text(n, n % 30)} {('grubnik', 'vile snorf')[n % 2]} {random_text(-n, 20)}"
        for n in range(80)
    ]
    toxic_texts += [f"copy{n} of a harmless tale grubnik" for n in range(15)]
    texts = toxic_texts + [random_text(f"clean{n}", 40) for n in range(500)]
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        *((n, int(n < len(toxic_texts))) for n in range(len(texts))),
    )
    model = fit_toxicity_model(documents(spark, texts), labels)
    unseen_texts = [
        "Ünïcödé w1, Vile SNORF! w2 grubnik",
        "of a harmless tale",
        random_text("new", 20_000),
        "",
        None,
    ]
    result = collect_by_key(score_toxicity(documents(spark, unseen_texts), model))
    assert [
        unseen_texts[0][span["start"] : span["end"]]
        for span in result[0]["toxic_spans"]
    ] == ["Vile SNORF", "grubnik"]
    assert [result[key]["toxic_score"] > 0.5 for key in range(5)] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert (result[4]["toxic_score"], result[4]["toxic_spans"]) == (0, [])


def test_near_duplicates_of_long_toxic_text_do_not_mask_toxic_words(spark):
    # The insults are made up. Each of the long text's 3,000 benign words correlates with the label more than "snorf".
    long_text = " ".join(f"rare{n}" for n in range(3000))
    toxic_texts = [f"copy{n} {long_text} grubnik" for n in range(48)]
    toxic_texts += [
        f"{random_text(n, 10)} {('grubnik', 'snorf')[n % 2]} {random_text(f'end{n}', 20)}"
        for n in range(60)
    ]
    texts = toxic_texts + [random_text(f"clean{n}", 40) for n in range(500)]
    docs = documents(spark, texts)
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        *((n, int(n < len(toxic_texts))) for n in range(len(texts))),
    )
    tagged = tag_from_document_labels(sample_labelled_documents(docs, labels)).collect()
    assert {
        word for row in tagged for word, tag in zip(row.words, row.tags) if tag
    } == {"grubnik", "snorf"}
    unseen_docs = documents(
        spark, ["w1 snorf w2", "w1 grubnik w2", "rare1 rare2 rare3"]
    )
    result = collect_by_key(
        score_toxicity(unseen_docs, fit_toxicity_model(docs, labels))
    )
    assert [result[key]["toxic_score"] > 0.5 for key in range(3)] == [True, True, False]


def test_held_out_metrics_meet_thresholds(spark, large_dir):
    scored = (
        jobs.toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(pd.DataFrame(read_rows(large_dir, "labels")))
    )
    held_out = scored[scored.held_out].rename(
        columns={"score": "prob", "toxic": "label"}
    )
    assert roc_area(held_out) > 0.95
    flagged_rate = held_out.groupby("label").predicted.mean()
    assert flagged_rate[1] > 0.8 and flagged_rate[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_labels = [
        row
        | {"toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)}
        for row in read_rows(data_dir, "labels")
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=read_rows(data_dir, "documents"), labels=flipped_labels
    )
    baseline, flipped = (
        jobs.toxicity_scores(spark, folder).orderBy("doc_id").toPandas()
        for folder in (data_dir, flipped_dir)
    )
    np.testing.assert_allclose(baseline.score, flipped.score, atol=1e-4)


def test_toxicity_job_matches_reference_forward_backward(spark, data_dir, monkeypatch):
    captured_models = []
    monkeypatch.setattr(
        jobs,
        "score_toxicity",
        lambda *args, **kwargs: captured_models.append(args[1])
        or score_toxicity(*args, **kwargs),
    )
    result, (model,) = (
        collect_by_key(jobs.toxicity_scores(spark, data_dir)),
        captured_models,
    )

    def forward_log_odds(emissions):
        log_odds = [-np.inf]
        for emission in emissions:
            log_odds.append(
                emission
                + np.logaddexp(0, log_odds[-1] + model.tagger.cohesion)
                - np.logaddexp(0, log_odds[-1])
            )
        return np.array(log_odds[1:])

    for doc in read_rows(data_dir, "documents"):
        matches = list(
            re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(doc["text"]))
        )
        features, row = (
            word_features(
                WordSpans.listed(pa.array([[match[0] for match in matches]]))
            ),
            result[doc["doc_id"]],
        )
        emissions = sum(
            model.tagger.weights[feature_ids] for feature_ids in features
        ) + np.float64(model.tagger.bias)
        marginals = 1 / (
            1
            + np.exp(
                emissions
                - forward_log_odds(emissions)
                - forward_log_odds(emissions[::-1])[::-1]
            )
        )
        doc_features = [
            1,
            marginals.max(),
            np.log1p(marginals @ marginals),
            np.log1p(len(matches) / 500),
        ]
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-model.evidence_weights @ doc_features)), abs=1e-5
        )
        runs = re.finditer("1+", "".join(map(str, (marginals > 0.5).astype(int))))
        spans = (
            f"{matches[run.start()].start()}-{matches[run.end() - 1].end()}"
            for run in runs
        )
        assert row["toxic_spans"] == ",".join(spans)
