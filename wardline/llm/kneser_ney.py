"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained with Spark.

Each order is counted directly from the texts, highest order first. Counts are sharded by the hash of the full n-gram,
so frequent words do not cause skew. Shards are saved as sorted hash arrays, which scoring tasks memory-map.

Lower orders need each n-gram's continuation count (the number of distinct preceding words) and the counts of its
extensions. If every higher-order n-gram were unique, both could be derived from the n-gram's own frequency. Few are
repeated, so only those are propagated to the next lower order, each as one correction to its suffix and one to its
prefix.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from wardline.llm.hash_arrays import ShardedHashTable
from wardline.llm.ngram_counts import (
    PACKED_SCHEMA,
    CountAccumulator,
    KeyCounts,
    ngram_hashes,
    ngram_keys,
)
from wardline.llm.tasks import (
    map_batches,
    stored_in_place_of_shuffles,
    split_text_batches,
)
from wardline.sources import files

SHARD_BYTES = 4 << 20
CHUNK_BYTES = 2 << 20
PASSES = 4

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Each n-gram stores its count, followed by its context statistics: the sum of its extensions' counts and the number of
# extensions with a count of 1, 2, and 3 or more. These are the increments for one occurrence, assuming the preceding
# and following words have not been seen with that n-gram before.
_COUNTS_PER_OCCURRENCE = (1, 1, 1, 0, 0)
_NUM_STATISTICS = len(_COUNTS_PER_OCCURRENCE)
_NUM_SUMMARY_FIELDS = 6

_PARTIAL_COUNTS_SCHEMA = f"{PACKED_SCHEMA}, corrects boolean"
_SAVED_SHARD_SCHEMA = (
    "summary array<long>, prefix long, suffix long, frequency long, count long"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model saved in ``folder``.

    Shards are stored under a unique ``build`` directory because workers cache memory-mapped files by path.

    ``summaries[n]`` summarizes the n-gram counts (the word frequencies for n = 0): their sum, the number of entries,
    and how many equal 1, 2, 3 and 4. Below the highest order, counts are continuation counts, i.e. the number of
    distinct words preceding the n-gram.
    """

    folder: str
    build: str
    order: int
    shards: int
    summaries: Sequence[Sequence[int]] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        metadata = json.loads(files.read_bytes(spark, f"{folder}/model.json"))
        return cls(**metadata | {"folder": files.get_qualified_uri(spark, folder)})

    @property
    def train_tokens(self) -> int:
        return self.summaries[0][0]

    @property
    def vocabulary_size(self) -> int:
        return self.summaries[0][1]

    @property
    def entries(self) -> int:
        """The total number of words and n-grams. Each entry takes about eight bytes."""
        return sum(summary[1] for summary in self.summaries[1:])

    def table(self, level: int) -> ShardedHashTable:
        """Return the hash table for n-grams of order ``level``.

        Columns are the count, the context statistics (below the highest order) and the frequency (unigrams only).
        """
        width = (1 if level == self.order else _NUM_STATISTICS) + (level == 1)
        num_shards = self.shards if level > 1 else math.ceil(self.shards / 8)
        return ShardedHashTable(
            f"{self.folder}/{self.build}/{level}-grams", num_shards, width
        )

    def discounts(self, level: int) -> np.ndarray:
        """Estimate the discounts for counts of 1, 2, and 3 or more.

        Returns ``FALLBACK_DISCOUNTS`` if the counts are too sparse or any estimate is not positive.
        """
        count_freqs = np.array(self.summaries[level][2:], np.float64)
        counts = np.arange(1, 4)
        if count_freqs.all():
            estimates = (
                counts
                - (counts + 1)
                * count_freqs[0]
                / (count_freqs[0] + 2 * count_freqs[1])
                * count_freqs[1:]
                / count_freqs[:-1]
            )
            if (estimates > 0).all():
                return estimates
        return np.array(FALLBACK_DISCOUNTS)

    def look_up(self, keys: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Look up a contiguous range of ``ngram_keys`` positions in each level's table."""
        return [
            self.table(level).look_up(ngram_hashes(level_keys))
            for level, level_keys in enumerate(keys, 1)
        ]

    def probabilities(self, level_stats: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the token probability at each position of a ``look_up`` result.

        Values at the first position and at start tokens are not meaningful. All out-of-vocabulary words are treated as
        a single extra word.
        """
        probs = np.full(level_stats[0].shape[1], 1 / (self.vocabulary_size + 1))
        total, n_distinct, n1, n2, *_ = self.summaries[1]
        context = np.array([[total], [n1], [n2], [n_distinct - n1 - n2]])
        for level, stats in enumerate(level_stats, 1):
            counts, discounts = stats[0], self.discounts(level)
            discounted_counts = counts - np.append(0, discounts).take(
                counts, mode="clip"
            )
            backoff_mass = sum(
                discount * n_extensions
                for discount, n_extensions in zip(discounts, context[1:])
            )
            np.divide(
                discounted_counts + backoff_mass * probs,
                context[0],
                out=probs,
                where=context[0] > 0,
            )
            # The n-gram ending at position i is the context for position i + 1 at the next higher order.
            context = np.roll(stats[1:_NUM_STATISTICS], 1, axis=1)
        return probs


def _summarize_counts(counts: np.ndarray) -> list[int]:
    return [
        counts.sum(),
        np.count_nonzero(counts),
        *(np.count_nonzero(counts == k) for k in range(1, 5)),
    ]


@dataclass(frozen=True)
class _CountingPass:
    """Counts one level's n-grams for a range of ``shards``, using one shuffle partition per shard."""

    model: KneserNeyModel
    level: int
    shards: range

    def run(
        self, texts_df: DataFrame, higher_order_repeats_df: DataFrame | None
    ) -> DataFrame:
        """Count and save the shards. Return one ``summary`` row per shard and one row per repeated n-gram."""
        counts_df = map_batches(texts_df, self._occurrences, _PARTIAL_COUNTS_SCHEMA)
        if higher_order_repeats_df is not None:
            counts_df = counts_df.union(
                map_batches(
                    higher_order_repeats_df, self._corrections, _PARTIAL_COUNTS_SCHEMA
                )
            )
        placeholder_df = texts_df.sparkSession.range(
            self.shards.start, self.shards.stop, 1, 1
        )
        counts_df = counts_df.unionByName(
            placeholder_df.selectExpr("int(id) AS shard"), allowMissingColumns=True
        )
        partitioned_df = counts_df.repartitionById(
            len(self.shards), col("shard") - self.shards.start
        )
        return stored_in_place_of_shuffles(
            map_batches(partitioned_df, self._save_shard, _SAVED_SHARD_SCHEMA)
        )

    def _rows(self, key_counts: KeyCounts, corrects: bool) -> list:
        table = self.model.table(self.level)
        shard_ids = table.shard_of(key_counts.hashes)
        columns = KeyCounts.total(
            [
                key_counts.where(
                    (shard_ids >= self.shards.start) & (shard_ids < self.shards.stop)
                )
            ]
        ).packed(table)
        return [*columns, np.full(len(columns[0]), corrects)]

    def _occurrences(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for chunk in split_text_batches(batches, CHUNK_BYTES):
            keys = ngram_keys(chunk["text"], self.level)[0][-1]
            yield self._rows(
                KeyCounts(keys, np.ones((1, keys.shape[1]), np.int64)), corrects=False
            )

    def _corrections(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        """Yield count deltas for the suffix and prefix of each repeated higher-order n-gram.

        Its occurrences were counted as distinct n-grams, so the deltas subtract them and add the n-gram back once.
        """
        for batch in batches:
            prefixes, suffixes, frequencies, counts = (
                column.to_numpy() for column in batch.columns
            )
            suffix_deltas = np.pad(
                [1 - frequencies], ((0, _NUM_STATISTICS - 1), (0, 0))
            )
            prefix_deltas = [
                0 * counts,
                counts - frequencies,
                (counts == 1) - frequencies,
                counts == 2,
                counts > 2,
            ]
            keys = np.append(suffixes, prefixes).view(np.uint64)
            yield self._rows(
                KeyCounts(keys[None], np.hstack([suffix_deltas, prefix_deltas])),
                corrects=True,
            )

    def _save_shard(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        start_key = ngram_keys(pa.array([""]), self.level)[0][-1][:, :1]
        occurrences = CountAccumulator(len(start_key), 1)
        corrections = CountAccumulator(1, _NUM_STATISTICS)
        for batch in batches:
            shard_id = batch["shard"][0].as_py()
            occurrences.add(batch.filter(pc.invert(batch["corrects"])))
            corrections.add(batch.filter(batch["corrects"]))
        occurrences = occurrences.total()
        corrections = corrections.total()
        hashes = occurrences.hashes
        stats = np.outer(
            [1] if self.level == self.model.order else _COUNTS_PER_OCCURRENCE,
            occurrences.counts,
        )
        stats[:, np.searchsorted(hashes, corrections.hashes)] += corrections.counts[
            : len(stats)
        ]
        # The start token is only a context, so it is not counted as an n-gram.
        frequencies = occurrences.counts[0]
        counts = stats[0]
        frequencies[hashes == ngram_hashes(start_key)] = counts[
            hashes == ngram_hashes(start_key)
        ] = 0

        shard_values = np.vstack([stats, frequencies]) if self.level == 1 else stats
        self.model.table(self.level).write_shard(shard_id, hashes, shard_values)
        yield [
            [_summarize_counts(counts) + _summarize_counts(frequencies)],
            *[[None]] * 4,
        ]
        if self.level > 1:
            repeated = KeyCounts(
                occurrences.keys, np.stack([frequencies, counts])
            ).where(frequencies > 1)
            yield [
                pa.nulls(len(repeated)),
                *repeated.keys.view(np.int64),
                *repeated.counts,
            ]


def train_kneser_ney(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    shard_bytes: int = SHARD_BYTES,
    passes: int = PASSES,
) -> KneserNeyModel:
    """Train a model on all n-grams in ``docs`` and save it to ``folder``, which must be new and on shared storage.

    Texts are split on whitespace without truncation, A-Z is lowercased, and one end token is appended. Null texts are
    treated as empty, duplicate rows are not removed, and other columns are ignored. Empty input produces a model with
    an empty vocabulary that assigns probability one to every token.

    One shard is created per ``shard_bytes`` of text, which bounds task memory. Each order's shards are counted in
    ``passes`` ranges, and each range's shuffle files are released before the next starts, so more passes use less disk
    but scan the input more often. The highest order runs first, with the most free disk, and uses half as many passes;
    unigrams use one. Neither setting affects scores. Shard files depend only on the texts, so task retries are
    idempotent.
    """
    spark = docs.sparkSession
    if min(order, passes) < 1:
        raise ValueError("order and passes must be positive")
    if files.list_directory(spark, folder):
        raise FileExistsError(folder)
    texts_df = docs.select(col("text").cast("string"))
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    model = KneserNeyModel(
        files.get_qualified_uri(spark, folder),
        uuid.uuid4().hex,
        order,
        n_bytes // shard_bytes + 1,
    )

    summaries, repeats_df = [], None
    for level in range(order, 0, -1):
        num_passes = (
            1 if level == 1 else math.ceil(passes / 2) if level == order else passes
        )
        bounds = np.unique(
            np.linspace(0, model.table(level).shards, num_passes + 1, dtype=int)
        ).tolist()
        pass_dfs = [
            _CountingPass(model, level, shards).run(texts_df, repeats_df)
            for shards in map(range, bounds, bounds[1:])
        ]
        level_df = reduce(DataFrame.union, pass_dfs)
        totals = list(
            level_df.agg(
                *(F.sum(col("summary")[i]) for i in range(2 * _NUM_SUMMARY_FIELDS))
            ).first()
        )
        summaries, repeats_df = [
            totals[:_NUM_SUMMARY_FIELDS],
            *summaries,
        ], level_df.filter("count IS NOT NULL").drop("summary")
    model = replace(model, summaries=[totals[_NUM_SUMMARY_FIELDS:], *summaries])
    files.write_bytes(spark, f"{folder}/model.json", json.dumps(asdict(model)).encode())
    return model
