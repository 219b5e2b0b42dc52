"""Tag toxic spans with a conditional random field (CRF) and aggregate its marginals into document scores.

The tagger is trained on word-level tags. When only document labels are available, ``tag_from_document_labels`` first
infers the tags by weak supervision. Logistic regression then maps each text's marginals to a probability, so a long
text does not score as toxic merely by accumulating many low marginals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wardline.execution import stored
from wardline.llm import ragged
from wardline.llm.crf import SpanTagger, minimise_lbfgs
from wardline.llm.tasks import add_text_columns
from wardline.llm.words import ALPHANUMERIC, WordSpans

SNIPPET_WORDS = 24


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum training sample sizes. All samples are drawn deterministically by hash.

    ``documents`` limits the labelled documents read. The tagger is trained on up to ``snippets`` snippets of
    ``SNIPPET_WORDS`` words that contain a toxic word, and up to as many that do not.
    """

    documents: int = 20_000
    snippets: int = 6_000


def _split_words(texts: pa.Array) -> WordSpans:
    return WordSpans.split(texts, ALPHANUMERIC, lower=True)


def _to_word_lists(texts: pa.Array) -> list[pa.Array]:
    words = _split_words(texts)
    return [pa.ListArray.from_arrays(words.bounds, words.strings())]


def _build_document_features(marginals: np.ndarray, words: WordSpans) -> np.ndarray:
    """Return per-text features: intercept, maximum marginal, log soft count of toxic words, and log length."""
    max_marginals = ragged.segment_reduce(np.maximum, marginals, words.bounds)
    soft_counts = ragged.segment_reduce(np.add, marginals**2, words.bounds)
    return np.column_stack(
        [
            np.ones(len(max_marginals)),
            max_marginals,
            np.log1p(soft_counts),
            np.log1p(words.counts / 500),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    tagger: SpanTagger
    evidence_weights: np.ndarray

    def score(self, texts: pa.Array) -> list:
        words = _split_words(texts)
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(
            _build_document_features(marginals, words) @ self.evidence_weights
        ) * (words.counts > 0)
        return [
            scores,
            words.character_spans(*ragged.true_runs(marginals > 0.5, words.bounds)),
        ]


def _log_likelihood_ratio(positives: Column, total: Column, base_rate: float) -> Column:
    """Return the binomial log-likelihood ratio of the observed rate against ``base_rate``."""
    negative_term = coalesce(
        (total - positives) * log((1 - positives / total) / (1 - base_rate)), lit(0)
    )
    return positives * log(positives / total / base_rate) + negative_term


def _find_candidate_words(
    sample: DataFrame, base_rate: float, min_llr: float
) -> DataFrame:
    """Return ``words`` associated with toxicity, their toxic ``documents``, and their document frequency (``rows``).

    Words with the same documents and frequency get the same estimate, so they are grouped into one row. This keeps
    the result small when the sample contains near-duplicates of a long text.
    """
    with_ids = sample.withColumn("document", monotonically_increasing_id())
    doc_words = with_ids.select(
        "document", "toxic", explode(array_distinct("words")).alias("word")
    )
    word_counts = (
        doc_words.groupBy("word")
        .agg(count_if("toxic").alias("hits"), count("*").alias("rows"))
        .filter(col("hits") > col("rows") * math.sqrt(base_rate))
        .filter(_log_likelihood_ratio(col("hits"), col("rows"), base_rate) >= min_llr)
    )
    return (
        doc_words.filter("toxic")
        .join(word_counts, "word")
        .groupBy("word", "rows")
        .agg(sort_array(collect_list("document")).alias("documents"))
        .groupBy("documents", "rows")
        .agg(collect_list("word").alias("words"))
    )


def _select_toxic_words(
    sample: DataFrame, min_llr: float = 6.0, num_iterations: int = 300
) -> list[str]:
    """Return the words that explain the toxic labels under a noisy-OR model.

    Each word independently makes its document toxic with its own probability. Expectation maximisation apportions
    each label among the document's candidate words, which eliminates those that merely co-occur with toxic words.
    """
    base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if not base_rate or base_rate == 1:
        return []
    candidates = _find_candidate_words(sample, base_rate, min_llr).toArrow()
    doc_lists = candidates["documents"].combine_chunks()
    group_sizes = pc.list_value_length(candidates["words"]).to_numpy()
    group_ids = pc.list_parent_indices(doc_lists).to_numpy()
    doc_indices = doc_lists.flatten().dictionary_encode().indices.to_numpy()
    word_probs = np.full(len(candidates), 0.1)
    smoothed_counts = candidates["rows"].to_numpy() + 2
    for _ in range(num_iterations):
        nontoxic_probs = (1 - base_rate / 100) * np.exp(
            np.bincount(doc_indices, (group_sizes * np.log1p(-word_probs))[group_ids])
        )
        word_probs = (
            np.bincount(
                group_ids,
                word_probs[group_ids] / (1 - nontoxic_probs[doc_indices]),
                len(candidates),
            )
            / smoothed_counts
        )
    return sorted(
        pc.list_flatten(candidates["words"].filter(word_probs >= 0.1)).to_pylist()
    )


def tag_from_document_labels(sample: DataFrame) -> DataFrame:
    """Add ``tags`` aligned with ``words``: true for the inferred toxic words in documents labelled ``toxic``."""
    toxic_words = _select_toxic_words(sample)
    return sample.withColumn(
        "tags", transform("words", lambda word: col("toxic") & word.isin(toxic_words))
    )


def fit_tagger(
    tagged: DataFrame, max_snippets: int = TrainingLimits.snippets
) -> SpanTagger:
    """Fit the CRF on the equal-length array columns ``words`` and ``tags``. Null tags are treated as false."""

    def slice_snippet(column: str, start: Column) -> Column:
        end = least(start + SNIPPET_WORDS, size("words"))
        return transform(
            sequence(start, end - 1), lambda position: get(column, position)
        ).alias(column)

    starts = sequence(lit(0), size("words") - 1, lit(SNIPPET_WORDS))
    snippet_array = transform(
        starts,
        lambda start: struct(
            slice_snippet("words", start), slice_snippet("tags", start)
        ),
    )
    snippets = tagged.filter(size("words") > 0).select(inline(snippet_array))
    is_toxic = coalesce(array_contains("tags", True), lit(False))
    sort_key = xxhash64("words", "tags")
    samples = [
        snippets.filter(condition).orderBy(sort_key).limit(max_snippets).toArrow()
        for condition in (is_toxic, ~is_toxic)
    ]
    words, tags = (
        column.combine_chunks() for column in pa.concat_tables(samples).columns
    )
    word_labels = tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
    return SpanTagger.fit(WordSpans.listed(words, lower=True), word_labels)


def calibrate(
    tagger: SpanTagger, sample: DataFrame, l2_penalty: float = 0.05
) -> ToxicityModel:
    """Fit a logistic regression that predicts ``toxic`` from the tagger's marginals over ``words``."""
    broadcast_tagger = sample.sparkSession.sparkContext.broadcast(tagger)

    def extract_features(texts: pa.Array) -> list:
        words = _split_words(texts)
        return [
            _build_document_features(
                broadcast_tagger.value.marginals(words), words
            ).tolist()
        ]

    texts = sample.select(array_join("words", " ").alias("text"), "toxic")
    labels, features = (
        add_text_columns(
            texts, extract_features, "evidence array<double>", keep=["toxic"]
        )
        .toArrow()
        .columns
    )
    # Regularise towards a prior under which one high-confidence toxic word makes the text toxic.
    prior_weights = np.array([-3.0, 4.0, 0.0, 0.0])
    labels, features = labels.to_numpy(), pc.list_flatten(features).to_numpy().reshape(
        -1, len(prior_weights)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior_weights
        loss = (
            np.logaddexp(0, logits).sum()
            - logits[labels].sum()
            + l2_penalty / 2 * delta @ delta
        )
        return loss, (_sigmoid(logits) - labels) @ features + l2_penalty * delta

    return ToxicityModel(tagger, minimise_lbfgs(objective, prior_weights, 200))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = TrainingLimits.documents
) -> DataFrame:
    """Sample up to ``max_documents`` labelled ids and return (words, toxic) for their distinct texts.

    Null ids, labels and texts are ignored. An id or text with conflicting labels is treated as toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    distinct_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return stored(
        add_text_columns(
            distinct_texts, _to_word_lists, "words array<string>", keep=["toxic"]
        )
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic). If they are empty or have no toxic examples, the model flags nothing."""
    sample = sample_labelled_documents(docs, labels, limits.documents)
    return calibrate(
        fit_tagger(tag_from_document_labels(sample), limits.snippets), sample
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``toxic_score``, the probability that the document is toxic, and ``toxic_spans`` as (start, end) pairs.

    Spans are runs of words with a marginal above 0.5, given as zero-based character offsets. A text that is null or
    has no words scores zero and has no spans. Each row is scored independently as a single CRF sequence, regardless of
    length. Existing columns with the output names are overwritten, and empty input gives empty output. The broadcast
    model has a fixed size of 16 MB.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "toxic_score double, toxic_spans array<struct<start: long, end: long>>"
    return add_text_columns(
        docs, lambda texts: broadcast_model.value.score(texts), schema, keep
    )
