"""Score texts with a Kneser-Ney language model.

If the model fits on one machine, every scoring task memory-maps all of its shards and no shuffle is needed. Otherwise
the n-gram hashes are shuffled by shard, and each task maps only the shards it needs. Both paths give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from wardline.execution import stored
from wardline.llm import ragged
from wardline.llm.columns import passthrough_columns, named
from wardline.llm.kneser_ney import CHUNK_BYTES, KneserNeyModel
from wardline.llm.ngram_counts import ngram_hashes, ngram_keys
from wardline.llm.tasks import add_text_columns, map_batches, split_text_batches

# About 48 GB.
MAX_MAPPED_ENTRIES = 6_000_000_000
POSITIONS_PER_BATCH = 1 << 19

_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, lm_score double, perplexity double"


def _compute_scores(
    model: KneserNeyModel,
    probs: np.ndarray,
    frequencies: np.ndarray,
    bounds: np.ndarray,
) -> list:
    """Compute the ``_SCORES_SCHEMA`` columns from per-position probabilities and word frequencies.

    The first position of each text is not a token and is not scored.
    """
    unigram_probs = (frequencies + 1) / (model.train_tokens + model.vocabulary_size + 1)
    unigram_probs[bounds[:-1]] = probs[bounds[:-1]] = 1
    unigram_score, lm_score = (
        ragged.segment_reduce(np.add, np.log10(p), bounds)
        for p in (unigram_probs, probs)
    )
    n_tokens = np.diff(bounds) - 1
    n_known = ragged.segment_reduce(np.add, frequencies > 0, bounds, np.int64)
    return [n_tokens, n_known, unigram_score, lm_score, 10 ** (-lm_score / n_tokens)]


def _score_memory_mapped(texts: pa.Array, model: KneserNeyModel) -> list:
    keys, bounds = ngram_keys(texts, model.order)
    probs = np.ones(bounds[-1])
    frequencies = np.zeros(bounds[-1], np.int64)
    for start in range(1, bounds[-1], POSITIONS_PER_BATCH):
        batch_slice = slice(start, start + POSITIONS_PER_BATCH)
        counts = model.look_up(
            [level_keys[:, start - 1 : batch_slice.stop] for level_keys in keys]
        )
        probs[batch_slice], frequencies[batch_slice] = (
            model.probabilities(counts)[1:],
            counts[0][-1, 1:],
        )
    return _compute_scores(model, probs, frequencies, bounds)


def _lookup_in_shards(
    texts_df: DataFrame, model: KneserNeyModel, level: int
) -> DataFrame:
    """Look up one n-gram level's counts for every text position, and collect them in order per ``row_id``."""
    table = model.table(level)

    def build_lookup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for chunk in split_text_batches(batches):
            keys, bounds = ngram_keys(chunk["text"], level)
            positions = chunk["row_id"].take(
                ragged.segment_ids(np.diff(bounds))
            ), ragged.concat_ranges(0, np.diff(bounds))
            hashes = ngram_hashes(keys[-1])
            yield [*positions, table.shard_of(hashes), hashes.view(np.int64)]

    def look_up_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            counts = table.look_up(batch["key"].to_numpy().view(np.uint64)).T.ravel()
            yield [
                batch["row_id"],
                batch["token"],
                pa.FixedSizeListArray.from_arrays(counts, table.width),
            ]

    # Rebalance so that a shard skewed by a hot key is split across several tasks.
    keys_df = map_batches(
        texts_df, build_lookup_keys, "row_id long, token int, shard int, key long"
    ).hint("rebalance", "shard")
    counts_df = map_batches(
        keys_df, look_up_counts, "row_id long, token int, counts array<long>"
    )
    ordered_counts = sort_array(collect_list(struct("token", "counts")))["counts"]
    return counts_df.groupBy("row_id").agg(ordered_counts.alias(f"level_{level}"))


def _score_with_shuffle(
    docs: DataFrame, model: KneserNeyModel, passthrough: Sequence[str]
) -> DataFrame:
    aliases = [f"column_{i}" for i in range(len(passthrough))]
    levels = range(1, model.order + 1)
    indexed_df = docs.select(
        monotonically_increasing_id(),
        col("text").cast("string"),
        *map(named, passthrough),
    )
    joined_df = texts_df = stored(indexed_df.toDF("row_id", "text", *aliases))
    for level in levels:
        joined_df = joined_df.join(
            stored(_lookup_in_shards(texts_df.select("row_id", "text"), model, level)),
            "row_id",
        )

    def score_batch(_, *level_counts: pa.ListArray) -> list:
        bounds = ragged.bounds_from_lengths(level_counts[0].value_lengths().to_numpy())
        counts = [
            level.flatten().flatten().to_numpy().reshape(bounds[-1], -1).T
            for level in level_counts
        ]
        return _compute_scores(
            model, model.probabilities(counts), counts[0][-1], bounds
        )

    scored_df = add_text_columns(
        joined_df,
        score_batch,
        _SCORES_SCHEMA,
        aliases,
        also=[f"level_{level}" for level in levels],
    )
    return scored_df.toDF(*passthrough, *StructType.fromDDL(_SCORES_SCHEMA).names)


def score_documents(
    docs: DataFrame,
    model: KneserNeyModel,
    keep: Sequence[str] | None = None,
    max_mapped_entries: int = MAX_MAPPED_ENTRIES,
) -> DataFrame:
    """Add ``lm_score`` (the text's log10 probability), ``perplexity``, ``n_tokens`` and ``n_known``.

    Also adds ``unigram_score``, a baseline log10 probability under an add-one smoothed unigram model. A null or empty
    text is scored as just the end token. Very long texts are looked up in chunks, which does not affect the result.
    Rows are scored independently, regardless of id. Existing columns with the output names are overwritten, and empty
    input gives empty output.
    """
    if model.entries > max_mapped_entries:
        return _score_with_shuffle(
            docs,
            model,
            passthrough_columns(docs, keep, StructType.fromDDL(_SCORES_SCHEMA).names),
        )
    return add_text_columns(
        docs,
        partial(_score_memory_mapped, model=model),
        _SCORES_SCHEMA,
        keep,
        chunk_bytes=CHUNK_BYTES,
    )
