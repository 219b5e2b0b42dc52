"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *gain* is the log ratio of its probability in the target to that in the
source corpus, and a document's *weight* is the mean gain of its features. Taking the top weights after adding Gumbel
noise samples without replacement, with probability exponential in the weight. All values are fixed-point integers in
thousandths and sums are computed from bit planes, so results do not depend on addition order.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from wardline.execution import run_concurrently, stored
from wardline.llm.bit_planes import SignedPlanes
from wardline.llm.columns import passthrough_columns, named, nulls_last_key
from wardline.llm.tasks import add_text_columns, map_batches, split_text_batches
from wardline.llm.words import ALPHANUMERIC, WordSpans
from wardline.operators.ordering import number_rows
from wardline.sources import files

SCALE = 1000
WORDS_AT_ONCE = 1 << 18

_ALL_ONES = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _ALL_ONES) ^ _ALL_ONES for byte in range(256)], np.uint32
)
_LONG_WORD_BYTES = 32

_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")


def _crc_step(registers: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ values) ^ (registers >> 8)


def _crc_update_words(
    registers: np.ndarray, words: WordSpans, positions: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 registers updated with one word each. Short words are vectorized, one byte per step."""
    starts = words.starts[positions]
    ends = words.ends[positions]
    data = np.frombuffer(words.data, np.uint8)
    lengths = np.minimum(ends - starts, _LONG_WORD_BYTES + 1).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    *active_starts, n_short = np.searchsorted(
        lengths[order], np.arange(_LONG_WORD_BYTES + 1), "right"
    ).tolist()
    states = registers[order[:n_short]]
    cursors = starts[order[:n_short]]
    result = np.empty_like(registers)
    for offset, start in enumerate(active_starts):
        states[start:] = _crc_step(states[start:], data[offset:].take(cursors[start:]))
    result[order[:n_short]] = states
    for i in order[n_short:].tolist():
        result[i] = (
            zlib.crc32(data[starts[i] : ends[i]], int(~registers[i])) ^ _ALL_ONES
        )
    return result


@dataclass(frozen=True)
class HashedNgrams:
    """Hashed n-gram features: all n-grams of 1 to ``longest`` words, joined by spaces and bucketed by CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.longest, self.buckets) < 1:
            raise ValueError("longest and buckets must be positive")

    @staticmethod
    def split(texts: pa.Array) -> WordSpans:
        return WordSpans.split(texts, ALPHANUMERIC, lower=True)

    def of(self, words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and bucket of every feature, in batches of bounded size."""
        for start in range(0, len(words), WORDS_AT_ONCE):
            positions = np.arange(start, min(start + WORDS_AT_ONCE, len(words)))
            text_ids = words.text_of(positions)
            crcs = np.full(len(positions), _ALL_ONES, np.uint32)
            for length in range(1, self.longest + 1):
                if length > 1:
                    has_next = positions + 1 < words.bounds[text_ids + 1]
                    positions = positions[has_next] + 1
                    text_ids = text_ids[has_next]
                    crcs = _crc_step(crcs[has_next], ord(" "))
                crcs = _crc_update_words(crcs, words, positions)
                yield text_ids, (~crcs % self.buckets).astype(np.int64)

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all texts. Each task emits at most one partial count per bucket."""

        def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            counts = np.zeros(self.buckets, np.int64)
            for chunk in split_text_batches(batches):
                for _, buckets in self.of(self.split(chunk["text"])):
                    counts += np.bincount(buckets, minlength=self.buckets)
            yield [np.flatnonzero(counts), counts[counts > 0]]

        partial_counts = map_batches(
            docs.select(col("text").cast("string")),
            count_partition,
            "bucket int, n long",
        )
        buckets, sums = partial_counts.groupBy("bucket").sum("n").toArrow().columns
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = sums.to_numpy()
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """An importance model whose ``gains`` holds one fixed-point log ratio per bucket of ``features``."""

    features: HashedNgrams
    gains: np.ndarray

    def __post_init__(self) -> None:
        if len(self.gains) != self.features.buckets:
            raise ValueError("an importance model needs one gain for each bucket")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one JSON file, so later crawls can be scored on the same scale without refitting."""
        payload = {"features": asdict(self.features), "gains": self.gains.tolist()}
        files.write_bytes(spark, path, json.dumps(payload).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportanceModel:
        payload = json.loads(files.read_bytes(spark, path))
        return cls(
            HashedNgrams(**payload["features"]), np.array(payload["gains"], np.int64)
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model from the bucket frequencies of ``docs`` and ``target``, with add-one smoothing.

    Null and empty texts are ignored, duplicate rows are each counted, and an empty table gives a uniform distribution.
    """
    counts = run_concurrently(
        docs.sparkSession,
        partial(features.count, docs),
        partial(features.count, target),
    )
    (src_counts, src_total), (tgt_counts, tgt_total) = (
        (n + 1.0, float(n.sum() + features.buckets)) for n in counts
    )
    ratios = tgt_counts * src_total / (src_counts * tgt_total)
    return ImportanceModel(
        features,
        np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()]),
    )


def _compute_weights(
    texts: pa.Array, features: HashedNgrams, gains: SignedPlanes
) -> list[np.ndarray]:
    words = features.split(texts)
    counts, totals = np.zeros((2, len(texts)), np.int64)
    for text_ids, buckets in features.of(words):
        counts += np.bincount(text_ids, minlength=len(texts))
        totals += gains.totals(text_ids, buckets, len(texts))
    return [words.counts, counts, totals // np.maximum(counts, 1)]


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean gain over all of a text's features, rounded down).

    Null texts and texts with no words get a weight of zero. Rows are scored independently, without a shuffle. Existing
    columns with the output names are replaced.
    """
    weight_fn = partial(
        _compute_weights, features=model.features, gains=SignedPlanes(model.gains)
    )
    return add_text_columns(
        docs, weight_fn, ", ".join(f"{name} long" for name in _WEIGHT_COLUMNS), keep
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * ln(-ln(uniform)))


def resample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``add_importance_weights`` columns, a noisy ``score`` and a 1-based ``rank`` (null if not sampled).

    Samples the top ``percent`` of rows with at least ``min_words`` words, rounding the sample size down. Ties are
    broken by ascending ``doc_id``; a null id sorts last and is hashed as an empty string for the noise. Duplicate rows
    are each counted and get consecutive ranks. Empty input gives empty output.

    Scores are on a log scale, so their cardinality stays low at any corpus size. A histogram gives the cutoff score,
    and only rows at or above it are range-partitioned and sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie from 0 to 100")
    added_cols = [*_WEIGHT_COLUMNS, "score", "rank"]
    passthrough = passthrough_columns(docs, keep, added_cols)
    aliases = [f"column_{i}" for i in range(len(passthrough))]
    rows = docs.select(
        nulls_last_key("doc_id"), gumbel_noise(seed), "text", *map(named, passthrough)
    )
    weighted = add_importance_weights(
        rows.toDF("id", "noise", "text", *aliases), model, ["id", "noise", *aliases]
    )
    scored = stored(
        weighted.withColumn("score", col("weight") + col("noise")).drop("noise")
    )

    is_eligible = col("n_words") >= min_words
    histogram = (
        scored.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    scores, counts = (column.to_numpy() for column in histogram.columns)
    sample_size = int(Fraction(str(percent)) * int(counts.sum()) / 100)
    result = scored.withColumn("rank", lit(None).cast("long"))
    if sample_size:
        is_candidate = is_eligible & (
            col("score") >= int(scores[np.searchsorted(np.cumsum(counts), sample_size)])
        )
        ranked = number_rows(
            scored.filter(is_candidate),
            [desc("score"), "id", "n_features"],
            into="rank",
        ).rows
        ranked = ranked.withColumn(
            "rank", when(col("rank") < sample_size, col("rank") + 1)
        )
        result = result.filter(~is_candidate).unionByName(ranked)
    return result.select(*aliases, *added_cols).toDF(*passthrough, *added_cols)
