"""Exact substring deduplication: remove word windows that occur earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content:

1. A window's *anchor* is its minimizer (the n-gram with the smallest hash), so equal windows have equal anchors.
   Consecutive windows that share an anchor form a *passage*. Passages with a unique anchor contain no duplicates.
2. Of the remaining passages, the first occurrence of each content hash is sharded by anchor, unless no other first
   occurrence has that anchor. Each shard indexes the passages that share a window hash, queries the index with them,
   and reports the windows whose matching statistics reach the window length at an earlier position. To avoid skew,
   passages with a very common anchor are instead split into single windows and rehashed.
3. Later passages with the same hash are merged into runs and sharded by the earlier source text they appear to copy.
   Each shard indexes only that source text, queries the index with each distinct run, and reports matching windows.

Hashes are only used to generate candidates: a word is removed only if an index has matched a window containing it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wardline.execution import estimate_input_bytes, stored
from wardline.llm import ragged
from wardline.llm.columns import (
    IDENTITY_COLUMNS,
    passthrough_columns,
    identity_columns,
    named,
)
from wardline.llm.fm_index import SEPARATOR, FMIndex
from wardline.llm.tasks import (
    add_text_columns,
    map_batches,
    map_groups,
    stored_in_place_of_shuffles,
    split_text_batches,
)
from wardline.llm.words import WordSpans, hash_tuples, ngram_slices

SHARD_WORDS = 1 << 18
COMMON_ANCHOR_THRESHOLD = 4096
SEARCHES_PER_BATCH = 1 << 15

# Tasks look up common anchors modulo this value, which bounds the lookup table regardless of corpus size.
ANCHOR_REMAINDERS = 1 << 22

# Source text is indexed in blocks of this many windows, each co-located with all runs that appear to copy from it.
SOURCE_WINDOWS = 512

# Passages are shuffled as packed binary blobs: the number a task buffers before packing, and input bytes per bucket.
PARCELLED_PASSAGES = 1 << 18
BUCKET_BYTES = 8 << 20

# Role of a passage in its shard: first occurrence of a hash, source text, or a later copy of that source.
FIRST, SOURCE, COPY = range(3)

_PASSAGE_CHUNK_BYTES = 2 << 20
_KEY_COLUMNS = list(IDENTITY_COLUMNS)
_POSITION_SCHEMA = "doc_key long, text_key int, start int"
_PASSAGE_DTYPE = np.dtype(
    {
        "names": [
            *IDENTITY_COLUMNS,
            "start",
            "windows",
            "anchor",
            "content",
            "salt",
            "copies",
        ],
        "formats": ["i8", "i4", "i4", "i4", "i8", "i8", "i4", "i4"],
    }
)
_ROUTED_BY = ("role", "route", "lots")
_ROUTE = "role int, route long, lots int"
_OUTPUT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def _minimizer_positions(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``size`` hashes, by upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _extract_passages(
    chunk: pa.RecordBatch, words: WordSpans, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage with its anchor hash, content hash and the anchor's frequency within the chunk.

    One passage per anchor gets salt 0 and carries the chunk's count into the global aggregation. The rest are salted
    so that a common anchor does not become a hot key. Also returns each passage's word offset within the chunk.
    """
    anchor_words = math.ceil(window / 3)
    ngrams_per_window = window - anchor_words + 1
    starts, _ = words.windows(window)
    hashes = hash_tuples(ngram_slices(words.hashes(), anchor_words))
    minimizers = _minimizer_positions(hashes, ngrams_per_window)[starts]
    run_starts = np.flatnonzero(ragged.run_start_mask(minimizers))
    offsets = starts[run_starts]
    window_counts = np.diff(run_starts, append=len(starts))
    anchors = hashes[minimizers[run_starts]]
    last_ngram = offsets + window_counts + ngrams_per_window - 2
    steps = range(0, 2 * window - anchor_words, anchor_words)
    covering_hashes = [hashes[np.minimum(offsets + step, last_ngram)] for step in steps]
    content_hashes = hash_tuples([window_counts.view(np.uint64), *covering_hashes])

    order = np.argsort(anchors)
    group_bounds = ragged.run_bounds(anchors[order])
    salts = np.arange(1, len(order) + 1)
    anchor_counts = np.empty_like(order)
    salts[order[group_bounds[:-1]]], anchor_counts[order] = 0, np.repeat(
        np.diff(group_bounds), np.diff(group_bounds)
    )
    text_ids = words.text_of(offsets)
    position_columns = [
        *(chunk[key].take(text_ids) for key in IDENTITY_COLUMNS),
        offsets - words.bounds[text_ids],
    ]
    columns = [
        *position_columns,
        window_counts,
        anchors.view(np.int64),
        content_hashes.view(np.int64),
        salts,
        anchor_counts,
    ]
    return np.rec.fromarrays(columns, _PASSAGE_DTYPE), offsets


def _pack_passages_by_bucket(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int
) -> Iterator[list]:
    """Extract passages and pack them into binary blobs, bucketed by salted anchor.

    Shuffling one row per passage would cost more than shuffling the text itself.
    """

    def pack(passages: np.ndarray) -> list:
        bucket_ids = ((passages["anchor"] + passages["salt"]) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = ragged.run_bounds(bucket_ids[order])[:-1]
        return [
            bucket_ids[order[bucket_starts]],
            [
                passages.take(indices).tobytes()
                for indices in np.split(order, bucket_starts)[1:]
            ],
        ]

    buffer = []
    for chunk in split_text_batches(batches, _PASSAGE_CHUNK_BYTES):
        buffer.append(
            _extract_passages(chunk, WordSpans.split(chunk["text"]), window)[0]
        )
        if sum(map(len, buffer)) >= PARCELLED_PASSAGES:
            yield pack(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield pack(np.concatenate(buffer))


def _find_recurring_passages(parcels: pa.RecordBatch) -> list:
    passages = np.frombuffer(b"".join(parcels["passages"].to_pylist()), _PASSAGE_DTYPE)
    salted_anchors = passages["anchor"] + passages["salt"]
    order = np.argsort(salted_anchors)
    group_bounds = ragged.run_bounds(salted_anchors[order])
    counts = np.repeat(
        ragged.segment_reduce(
            np.add, passages["copies"][order], group_bounds, np.int64
        ),
        np.diff(group_bounds),
    )
    recurring = passages.take(order[counts > 1])
    return [
        *(recurring[name].copy() for name in _PASSAGE_DTYPE.names[:-2]),
        counts[counts > 1],
    ]


def _candidates(docs: DataFrame, window: int) -> DataFrame:
    """Return passages whose anchor occurs more than once. An anchor's maximum ``copies`` is its corpus frequency."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pack = partial(
        _pack_passages_by_bucket,
        window=window,
        buckets=max(2 * num_partitions, estimate_input_bytes(docs) // BUCKET_BYTES),
    )
    packed = map_batches(
        docs.select(*IDENTITY_COLUMNS, "text"), pack, "bucket long, passages binary"
    )
    schema = f"{_POSITION_SCHEMA}, windows int, anchor long, content long, copies long"
    return stored_in_place_of_shuffles(
        map_groups(packed, "bucket", _find_recurring_passages, schema)
    )


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices followed by one array per struct field."""
    fields = (field.to_numpy() for field in lists.flatten().flatten())
    return ragged.segment_ids(lists.value_lengths().fill_null(0).to_numpy()), *fields


def _sort_and_deduplicate(rows: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Sort the rows by ``keys`` and keep one row per distinct key."""
    rows = rows.sort_by([(key, "ascending") for key in keys])
    return rows.filter(
        np.any([ragged.run_start_mask(rows[key].to_numpy()) for key in keys], axis=0)
    )


def _cut_out(docs: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Extract each passage's words from its document as ``text``. ``passages`` must have the ``_ROUTE`` columns."""

    def extract_text(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for chunk in split_text_batches(
            _sort_and_deduplicate(batch, IDENTITY_COLUMNS) for batch in batches
        ):
            words = WordSpans.split(chunk["text"])
            text_ids, window_counts, starts, *route_columns = _unnest(chunk["passages"])
            for batch_slice in ragged.batch_slices(
                window_counts + window - 1, SHARD_WORDS
            ):
                content = words.joined(
                    words.bounds[text_ids[batch_slice]] + starts[batch_slice],
                    window_counts[batch_slice] + window - 1,
                )
                keys = (
                    chunk[key].take(text_ids[batch_slice]) for key in IDENTITY_COLUMNS
                )
                yield [
                    *keys,
                    *(column[batch_slice] for column in (starts, *route_columns)),
                    content,
                ]

    passage_list = collect_list(struct("windows", "start", *_ROUTED_BY)).alias(
        "passages"
    )
    return map_batches(
        docs.join(passages.groupBy(_KEY_COLUMNS).agg(passage_list), _KEY_COLUMNS),
        extract_text,
        f"{_POSITION_SCHEMA}, {_ROUTE}, text string",
    )


def _anchored_windows(
    batches: Iterable[pa.RecordBatch], window: int, remainders: np.ndarray
) -> Iterator[list]:
    """Yield the windows of each chunk's first passage per hash, if its anchor's remainder is in ``remainders``."""
    is_common = np.zeros(ANCHOR_REMAINDERS, bool)
    is_common[remainders] = True
    for chunk in split_text_batches(batches, _PASSAGE_CHUNK_BYTES):
        words = WordSpans.split(chunk["text"])
        passages, offsets = _extract_passages(chunk, words, window)
        selected = np.flatnonzero(is_common[passages["anchor"] % len(is_common)])
        if not len(selected):
            continue
        selected = selected[
            np.lexsort(
                [
                    passages[key][selected]
                    for key in ("start", *IDENTITY_COLUMNS[::-1], "content", "anchor")
                ]
            )
        ]
        selected = selected[
            ragged.run_start_mask(passages["anchor"][selected])
            | ragged.run_start_mask(passages["content"][selected])
        ]
        for batch_slice in ragged.batch_slices(
            passages["windows"][selected] * window, SHARD_WORDS
        ):
            batch = passages[selected[batch_slice]]
            counts = batch["windows"].astype(np.int64)
            content = words.joined(
                ragged.concat_ranges(offsets[selected[batch_slice]], counts),
                np.full(counts.sum(), window),
            )
            position_columns = (
                np.repeat(batch[key], counts) for key in (*IDENTITY_COLUMNS, "start")
            )
            yield [
                *position_columns,
                ragged.concat_ranges(batch["start"], counts),
                content,
            ]


def _single_windows(
    docs: DataFrame, firsts: DataFrame, common: DataFrame, window: int
) -> DataFrame:
    """Split first occurrences with a ``common`` anchor into single-window passages, anchored on the whole window.

    Windows are extracted and hashed map-side, because joining the documents with ``firsts`` would shuffle all the text.
    """
    (remainders,) = (
        common.select(pmod("anchor", ANCHOR_REMAINDERS).cast("int"))
        .distinct()
        .toArrow()
        .columns
    )
    extract_windows = partial(
        _anchored_windows, window=window, remainders=remainders.to_numpy()
    )
    windows = map_batches(
        docs.select(*IDENTITY_COLUMNS, "text"),
        extract_windows,
        f"{_POSITION_SCHEMA}, own_start int, text string",
    )
    hash_columns = xxhash64("text").alias("anchor"), xxhash64(lit(1), "text").alias(
        "content"
    )
    hashed = stored(
        windows.select(*IDENTITY_COLUMNS, "start", "own_start", *hash_columns)
    )
    single_windows = hashed.join(
        firsts.join(common, "anchor"), [*IDENTITY_COLUMNS, "start"], "left_semi"
    )
    single_windows = single_windows.selectExpr(
        *IDENTITY_COLUMNS, "own_start AS start", "1 AS windows", "anchor", "content"
    )
    return stored_in_place_of_shuffles(single_windows)


def _merge_duplicate_runs(candidates: DataFrame, firsts: DataFrame) -> DataFrame:
    """Merge consecutive duplicate passages into runs that copy the same ``source`` block at the same offset."""
    sources = firsts.filter("recurs").select(
        "anchor", "content", struct(*IDENTITY_COLUMNS, "start").alias("first")
    )
    block = floor(col("first.start") / SOURCE_WINDOWS).alias("block")
    duplicates = (
        candidates.join(sources, ["anchor", "content"])
        .filter(struct(*IDENTITY_COLUMNS, "start") > col("first"))
        .withColumn(
            "source", struct(*(f"first.{key}" for key in IDENTITY_COLUMNS), block)
        )
        .select(
            *IDENTITY_COLUMNS,
            "start",
            "windows",
            "source",
            expr("first.start - start AS shift"),
        )
    )
    group_keys = [*IDENTITY_COLUMNS, "source", "shift"]
    cumulative_spec = (
        Window.partitionBy(*group_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Gaps and islands: the cumulative number of skipped windows is constant within a run.
    skipped = col("start") + col("windows") - F.sum("windows").over(cumulative_spec)
    runs = (
        duplicates.repartition(*IDENTITY_COLUMNS)
        .distinct()
        .withColumn("skipped", skipped)
    )
    aggregations = F.min("start").alias("start"), F.sum("windows").cast("int").alias(
        "windows"
    )
    return stored_in_place_of_shuffles(
        runs.groupBy(*group_keys, "skipped").agg(*aggregations).drop("skipped")
    )


def _split_firsts_and_duplicates(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each anchor and content hash, and the remaining passages merged into runs."""
    aggregations = F.min(struct(*IDENTITY_COLUMNS, "start", "windows")).alias(
        "first"
    ), expr("count(*) > 1 AS recurs")
    grouped = passages.groupBy("anchor", "content").agg(*aggregations)
    firsts = stored_in_place_of_shuffles(
        grouped.select("anchor", "content", "first.*", "recurs")
    )
    return firsts, _merge_duplicate_runs(passages, firsts)


def _attach_source_text(runs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Union the runs with their source blocks, using shared routing keys so that they are co-located.

    To limit skew, the runs of a heavily copied block are salted across ``lots`` keys.
    """
    blocks = stored(
        runs.groupBy("source").agg(
            expr("min(start + shift) AS start"),
            expr("max(start + shift + windows) - min(start + shift) AS windows"),
            ceil(4 * F.sum(col("windows") + window - 1) / shard_words)
            .cast("int")
            .alias("lots"),
        )
    )
    salt = pmod(xxhash64(*IDENTITY_COLUMNS, "start"), "lots")
    copies = runs.join(blocks.select("source", "lots"), "source").select(
        *IDENTITY_COLUMNS,
        "start",
        "windows",
        lit(COPY),
        F.hash("source") + salt,
        lit(1),
    )
    source_keys = (f"source.{key}" for key in IDENTITY_COLUMNS)
    sources = blocks.select(
        *source_keys, "start", "windows", lit(SOURCE), F.hash("source"), "lots"
    )
    return copies.union(sources).toDF(
        *IDENTITY_COLUMNS, "start", "windows", *_ROUTED_BY
    )


def _encode_symbols(words: WordSpans) -> np.ndarray:
    """Dictionary-encode words as 1-based ids in order of first appearance, with a separator after each passage."""
    return np.insert(
        words.strings().dictionary_encode().indices.to_numpy() + 1,
        words.bounds[1:],
        SEPARATOR,
    )


def _match_within_passages(
    words: WordSpans, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows at symbol offsets ``starts`` that also occur earlier in these passages."""
    symbols = _encode_symbols(words)
    is_duplicate = np.zeros(len(starts), bool)
    index = FMIndex(symbols, window)
    for offset in range(0, len(starts), SEARCHES_PER_BATCH):
        batch_starts = starts[offset : offset + SEARCHES_PER_BATCH]
        # The query text is itself indexed, so a match requires a second occurrence.
        lengths, rows = index.matching_statistics(
            symbols, batch_starts + window - 1, copies=2
        )
        full_matches = np.flatnonzero(lengths >= window)
        is_duplicate[offset + full_matches] = (
            index.first_position(rows[full_matches]) < batch_starts[full_matches]
        )
    return is_duplicate


def _match_against_sources(
    words: WordSpans, starts: np.ndarray, window: int, sources: int
) -> np.ndarray:
    """Index only the first ``sources`` passages and return a mask of the subsequent windows that occur in them.

    Copies produce long matches, so one search of depth ``2 * window`` resolves a window and the ``window`` before it.
    """
    symbols = _encode_symbols(words)
    source_length = words.bounds[sources] + sources
    index = FMIndex(symbols[:source_length], 2 * window)
    is_duplicate = np.zeros(len(starts), bool)
    symbols[symbols > symbols[:source_length].max()] = SEPARATOR
    query_indices = np.flatnonzero(
        (starts >= source_length)
        & ((starts % window == 0) | (np.diff(starts, append=0) != 1))
    )
    for offset in range(0, len(query_indices), SEARCHES_PER_BATCH):
        batch_indices = query_indices[offset : offset + SEARCHES_PER_BATCH]
        match_counts = np.maximum(
            index.matching_statistics(symbols, starts[batch_indices] + window - 1)[0]
            - window
            + 1,
            0,
        )
        is_duplicate[
            ragged.concat_ranges(batch_indices - match_counts + 1, match_counts)
        ] = True
    return is_duplicate


def _has_duplicate_window_hash(words: WordSpans, window: int) -> np.ndarray:
    """Return a mask of the passages with a window whose sum of word hashes equals that of another window."""
    starts, counts = words.windows(window)
    prefix_sums = np.cumsum(np.append(np.uint64(0), words.hashes()))
    _, inverse, hash_counts = np.unique(
        prefix_sums[starts + window] - prefix_sums[starts],
        return_inverse=True,
        return_counts=True,
    )
    return ragged.segment_reduce(
        np.logical_or,
        hash_counts[inverse] > 1,
        ragged.bounds_from_lengths(counts),
        bool,
    )


def _search_shard(passages: pa.RecordBatch, window: int) -> list:
    """Search one shard and return a row for each interval of duplicate windows."""
    passages = _sort_and_deduplicate(passages, ("role", *IDENTITY_COLUMNS, "start"))
    if num_sources := np.count_nonzero(passages["role"].to_numpy() == SOURCE):
        runs = passages["text"][num_sources:].dictionary_encode()
        texts = pa.concat_arrays([passages["text"][:num_sources], runs.dictionary])
        passage_text_ids = np.append(
            np.arange(num_sources), num_sources + runs.indices.to_numpy()
        )
    else:
        passages = passages.filter(
            _has_duplicate_window_hash(WordSpans.split(passages["text"]), window)
        )
        texts = passages["text"]
        passage_text_ids = np.arange(len(passages))
    if not len(passages):
        return [[], [], [], []]
    words = WordSpans.split(texts)
    starts, counts = words.windows(window)
    window_text_ids = ragged.segment_ids(counts)
    bounds = ragged.bounds_from_lengths(counts)
    match = (
        partial(_match_against_sources, sources=num_sources)
        if num_sources
        else _match_within_passages
    )
    match_starts, match_ends = ragged.true_runs(
        match(words, starts + window_text_ids, window), bounds
    )

    interval_bounds = np.searchsorted(match_starts, bounds)
    interval_counts = np.diff(interval_bounds)[passage_text_ids]
    rows = ragged.segment_ids(interval_counts)
    intervals = ragged.concat_ranges(interval_bounds[passage_text_ids], interval_counts)
    start = (
        passages["start"].to_numpy()[rows]
        + (match_starts - bounds[window_text_ids[match_starts]])[intervals]
    )
    return [
        *(passages[key].take(rows) for key in IDENTITY_COLUMNS),
        start,
        (match_ends - match_starts)[intervals],
    ]


def _filter_shared_anchors(firsts: DataFrame) -> DataFrame:
    """Keep the first occurrences that share their anchor with another.

    Equal windows have their anchors at equal offsets, so a passage cannot contain a duplicate of its own windows.
    """
    with_counts = firsts.withColumn(
        "alike", count("*").over(Window.partitionBy("anchor"))
    )
    return stored_in_place_of_shuffles(
        with_counts.filter("alike > 1").select(
            *IDENTITY_COLUMNS, "start", "windows", "anchor"
        )
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, shard_words: int, common_anchor: int
) -> DataFrame:
    """Return ``findings``, a list of (start, windows) intervals, for each document with a duplicate window."""

    def count_shards(passages: DataFrame) -> int:
        (total_words,) = passages.selectExpr(
            f"coalesce(sum(bigint(lots) * (windows + {window - 1})), 0)"
        ).first()
        return total_words // shard_words + 1

    candidates = _candidates(docs, window)
    common = stored(
        candidates.filter(col("copies") > common_anchor).select("anchor").distinct()
    )
    firsts, runs = _split_firsts_and_duplicates(candidates.drop("copies"))
    if not common.isEmpty():
        _, single_window_runs = _split_firsts_and_duplicates(
            _single_windows(docs, firsts, common, window)
        )
        firsts = firsts.join(common, "anchor", "left_anti")
        runs = runs.union(single_window_runs)
    firsts = _filter_shared_anchors(firsts)
    firsts = firsts.selectExpr(
        *IDENTITY_COLUMNS,
        "start",
        "windows",
        f"{FIRST} AS role",
        "anchor AS route",
        "1 AS lots",
    )
    runs_with_sources = _attach_source_text(runs, window, shard_words)
    num_first_shards = count_shards(firsts)
    num_copy_shards = count_shards(runs_with_sources)
    routed = _cut_out(docs, firsts.unionByName(runs_with_sources), window)
    route_hash = xxhash64(col("route") + col("lot"))
    shard = when(col("role") == FIRST, pmod(route_hash, num_first_shards)).otherwise(
        -1 - pmod(route_hash, num_copy_shards)
    )
    sharded = routed.withColumn(
        "lot", explode(expr("sequence(0, lots - 1)"))
    ).withColumn("shard", shard)
    search = partial(_search_shard, window=window)
    intervals = map_groups(
        sharded.drop("route", "lots", "lot"),
        "shard",
        search,
        f"{_POSITION_SCHEMA}, windows int",
    )
    return intervals.groupBy(_KEY_COLUMNS).agg(
        collect_set(struct("start", "windows")).alias("findings")
    )


def _remove_spans(texts: pa.Array, findings: pa.ListArray, window: int) -> list:
    words = WordSpans.split(texts)
    text_ids, starts, window_counts = _unnest(findings)
    is_duplicate_start = np.zeros(len(words), bool)
    is_duplicate_start[
        ragged.concat_ranges(words.bounds[text_ids] + starts, window_counts)
    ] = True
    span_starts, span_ends = ragged.true_runs(is_duplicate_start, words.bounds)
    is_removed = np.zeros(len(words), bool)
    is_removed[
        ragged.concat_ranges(span_starts, span_ends - span_starts + window - 1)
    ] = True
    span_starts, span_ends = ragged.true_runs(is_removed, words.bounds)

    cut_offsets = [[origin] for origin in words.origins[:-1].tolist()]
    byte_ends = np.append(words.starts, len(words.data))[span_ends]
    for text_id, byte_start, byte_end in zip(
        words.text_of(span_starts).tolist(),
        words.starts[span_starts].tolist(),
        byte_ends.tolist(),
    ):
        cut_offsets[text_id] += [byte_start, byte_end]
    cleaned_texts = [
        (
            b"".join(
                words.data[start:stop]
                for start, stop in zip(offsets[0::2], [*offsets[1::2], text_end])
            )
            if is_valid
            else None
        )
        for offsets, text_end, is_valid in zip(
            cut_offsets, (words.origins[1:] - 1).tolist(), texts.is_valid().to_pylist()
        )
    ]
    n_removed = ragged.segment_reduce(np.add, is_removed, words.bounds, np.int64)
    return [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        words.character_spans(span_starts, span_ends),
    ]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    keep: Sequence[str] | None = None,
    shard_words: int = SHARD_WORDS,
    common_anchor: int = COMMON_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from ``text`` every word in a sequence of ``window`` words that also starts earlier in the input.

    Earlier means a smaller ``doc_id``, or an earlier position in the same document. Words are split on whitespace and
    compared without normalisation; a word is removed together with its trailing whitespace. Also adds ``n_words``
    (the input word count), ``n_removed``, and ``removed_spans`` (character offsets into the input text).

    A null text stays null and has no words. A very long text is read whole and spread across many shards. Null ids
    sort last. Duplicate rows count as one document and get the same result; different texts with the same id are
    ordered by hash. Existing columns with the output names are overwritten, and empty input gives empty output.
    ``shard_words`` (the maximum average shard size) and ``common_anchor`` bound task memory and do not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    output_columns = ["text", "n_words", "n_removed", "removed_spans"]
    passthrough = passthrough_columns(docs, keep, output_columns)
    aliases = [f"column_{i}" for i in range(len(passthrough))]
    # Every join with this DataFrame uses the same columns and join keys, so Spark shuffles the text only once.
    keyed = docs.select(
        *identity_columns(), col("text").cast("string"), *map(named, passthrough)
    )
    keyed = keyed.toDF(*IDENTITY_COLUMNS, "text", *aliases)
    with_spans = keyed.join(
        _find_duplicate_spans(keyed, window, shard_words, common_anchor),
        _KEY_COLUMNS,
        "left",
    )
    return add_text_columns(
        with_spans,
        partial(_remove_spans, window=window),
        _OUTPUT_SCHEMA,
        aliases,
        also=["findings"],
    ).toDF(*passthrough, *output_columns)
