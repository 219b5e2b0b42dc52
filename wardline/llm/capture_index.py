"""Merge the sorted index runs of many archives into a single index ordered by URL key and timestamp.

An index line consists of space-separated fields starting with the URL key and timestamp, so sorting lines sorts the
captures. The key space is split into range partitions of similar size, and each partition is merged by one task.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    nullif,
    pmod,
    size,
    split,
    substring,
    substring_index,
    xxhash64,
)

from wardline.llm.tasks import map_batches, map_groups
from wardline.operators.ordering import number_rows

CAPTURES_PER_PART = 10_000
SAMPLES_PER_PART = 64
MAX_PARTS = 200_000

# Partition boundary keys are broadcast, so they are truncated to fit this total byte budget.
SPLITTER_BYTES = 256 << 20

MISSING_VALUE = "-"
FIELDS = {
    "url_key": "string",
    "timestamp": "string",
    "page_id": "long",
    "record_type": "string",
    "payload_digest": "string",
    "archive": "string",
    "offset": "long",
    "length": "long",
}

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def escape_url(url: str) -> str:
    """Percent-encode a URL as printable ASCII without spaces."""
    return quote(url.strip(), _PUNCTUATION, errors="replace")


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style sort key: ``https://www.Example.com/a?y&x`` becomes ``com,example)/a?x&y``."""
    if not url:
        return MISSING_VALUE
    host, port, path, query = _URL_PATTERN.fullmatch(escape_url(url).lower()).groups("")
    labels = host.removeprefix("www.").strip(".").split(".")
    key = f"{','.join(reversed(labels))}{'' if port in (':', ':80', ':443') else port}){path.rstrip('/') or '/'}"
    return f"{key}?{'&'.join(sorted(query.split('&')))}" if query else key


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge k sorted runs with a loser tree, using one comparison per tree level for each item.

    The runs are leaves k to 2k - 1 of a binary tree, and each internal node stores the run that lost the comparison
    there. After the winning item is emitted, only the comparisons on the path from its leaf to the root are replayed.
    """
    cursors = [iter(run) for run in runs]
    heads = [next(cursor, None) for cursor in cursors]
    num_runs = len(heads)

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(cursors[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _sample_splitters(runs: DataFrame, captures_per_part: int) -> list[str]:
    """Return the lower bound of each partition except the first, from a deterministic sample of the captures.

    Captures are keyed by URL key, timestamp and page id, so a heavily captured URL can span several partitions.
    """
    num_captures = runs.agg(F.sum(size("lines"))).first()[0] or 0
    num_parts = min(math.ceil(num_captures / captures_per_part), MAX_PARTS)
    if num_parts <= 1:
        return []
    keys = runs.select(explode("lines")).select(
        substring_index("col", " ", 3).alias("key")
    )
    sample, sample_size = number_rows(
        keys.filter(pmod(xxhash64("key"), num_captures) < num_parts * SAMPLES_PER_PART),
        ["key"],
    )
    boundaries = sample.filter(
        f"place > 0 AND place % {math.ceil(sample_size / num_parts) or 1} = 0"
    )
    return sorted(
        {
            key
            for (key,) in boundaries.select(
                substring("key", 1, SPLITTER_BYTES // num_parts)
            ).collect()
        }
    )


def _partition_runs(
    batches: Iterable[pa.RecordBatch], splitters: Broadcast
) -> Iterator[list]:
    boundaries = splitters.value
    for batch in batches:
        slices = []
        for archive, block, lines in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            start = 0
            while start < len(lines):
                part = bisect_right(boundaries, lines[start])
                end = (
                    bisect_left(lines, boundaries[part])
                    if part < len(boundaries)
                    else len(lines)
                )
                slices.append((part, archive, block, lines[start:end]))
                start = end
        if slices:
            yield list(zip(*slices))


def _merge_part(slices: pa.RecordBatch) -> list:
    sorted_slices = sorted(
        zip(*(slices[name].to_pylist() for name in ("archive", "block", "lines")))
    )
    runs = [
        chain(*(lines for _, _, lines in blocks))
        for _, blocks in groupby(sorted_slices, itemgetter(0))
    ]
    merged = list(merge_runs(runs))
    return [pa.repeat(slices["part"][0], len(merged)), range(len(merged)), merged]


def merge_capture_index(
    runs: DataFrame, captures_per_part: int = CAPTURES_PER_PART
) -> DataFrame:
    """Return one row per capture with the ``FIELDS`` columns, globally ordered by ``index_part``, ``index_position``.

    ``runs`` has columns (archive, block, lines), and each archive's lines must be sorted across its blocks. In the
    result, a URL's captures are contiguous and oldest first, with ties broken by the rest of the line. Duplicate lines
    are kept. Each partition holds about ``captures_per_part`` captures, regardless of the number of cores or archives.
    """
    splitters = runs.sparkSession.sparkContext.broadcast(
        _sample_splitters(runs, captures_per_part)
    )
    slices = map_batches(
        runs.select("archive", "block", "lines"),
        partial(_partition_runs, splitters=splitters),
        "part int, archive string, block int, lines array<string>",
    )
    merged = map_groups(
        slices, "part", _merge_part, "index_part int, index_position long, line string"
    )
    fields = (
        nullif(col("fields")[index], lit(MISSING_VALUE)).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(FIELDS.items())
    )
    return merged.withColumn("fields", split("line", " ")).select(
        "index_part", "index_position", *fields
    )
