"""Parallel CSV parsing by splitting a file into blocks of complete records, each with a copy of the header.

Gzip files are not splittable, so a single task decompresses the file, finds the record boundaries, and emits the blocks
as raw bytes. All field parsing happens after the shuffle.

Uncompressed files are splittable, but a task cannot tell whether its split starts inside a quoted value. Each task
therefore computes record boundaries for both cases, and a window over this small metadata selects the correct one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from wardline.execution import broadcast_if_small, register_pickle_by_value, stored

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 18

# Keep row groups small: the values are large, and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

_RECORD_ENDS_TYPE = "struct<first_end: long, last_end: long, left_open: boolean>"
_CHUNK_SCHEMA = f"file long, start long, number long, content binary, if_outside {_RECORD_ENDS_TYPE}, if_inside {_RECORD_ENDS_TYPE}"
_FILE_ORDER_WINDOW = "PARTITION BY file ORDER BY start, number"
_UNCLOSED_QUOTE_ERROR = "a CSV file ends inside a quoted value"


def ends_inside_quotes(lines: pa.Array, sep: str, inside: bool = False) -> np.ndarray:
    """Return a mask of the lines that end inside a quoted value. ``inside`` is the state before the first line.

    As in the CSV parser, a quote opens a value only at the start of a field, and a doubled quote does not close it.
    """
    quoted_content = '(?:[^"]|"")*'
    escaped_sep = re.escape(sep)
    field_suffix = f'(?:[^"{escaped_sep}][^{escaped_sep}]*)?{escaped_sep}'
    open_prefix = f'(?:(?:"{quoted_content}")?{field_suffix})*"'

    def match_lines(prefix: str) -> np.ndarray:
        return pc.match_substring_regex(lines, f"^{prefix}{quoted_content}$").to_numpy(
            zero_copy_only=False
        )

    open_indices = np.flatnonzero(match_lines(open_prefix))
    result = np.zeros(len(lines), bool)
    line_idx = 0
    close_indices = (
        np.flatnonzero(
            ~match_lines(f'(?:{quoted_content}"{field_suffix}{open_prefix})?')
        )
        if inside or len(open_indices)
        else open_indices
    )
    while line_idx < len(lines):
        transitions = close_indices if inside else open_indices
        transition_idx = next(
            iter(transitions[transitions.searchsorted(line_idx) :]), len(lines)
        )
        result[line_idx:transition_idx], result[transition_idx : transition_idx + 1] = (
            inside,
            not inside,
        )
        line_idx, inside = transition_idx + 1, not inside
    return result


def _join_lines(lines: pa.Array) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar(b"\n", lines.type)
    )[0].as_py()


def _iter_file_blocks(line_batches: Iterable[pa.Array], sep: str) -> Iterator[bytes]:
    header, pending, inside = None, [], False
    for lines in line_batches:
        header = header or next(
            filter(bytes.strip, (line.as_py() for line in lines)), None
        )
        open_quote_mask = ends_inside_quotes(lines, sep, inside)
        record_ends = np.flatnonzero(~open_quote_mask)
        block_ids = (
            np.cumsum(pc.binary_length(lines).to_numpy() + 1)[record_ends]
            // BLOCK_BYTES
        )
        start, inside = 0, open_quote_mask[-1]
        for end in (
            (record_ends[np.diff(block_ids, append=-1) != 0] + 1).tolist()
            if header
            else ()
        ):
            yield b"\n".join([*pending, _join_lines(lines[start:end]), b""])
            pending, start = [header], end
        if start < len(lines):
            pending.append(_join_lines(lines[start:]))
    if inside:
        raise ValueError(_UNCLOSED_QUOTE_ERROR)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` as bytes, with its file path hash (``file``) and input split offset (``start``)."""
    split_columns = (
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
    )
    return spark.read.text(path, lineSep="\n").selectExpr(
        *split_columns, "binary(value) AS line"
    )


def _iter_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    for batch in batches:
        split_keys = np.column_stack([batch["file"], batch["start"]])
        starts = [
            0,
            *(
                np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(split_keys[start].tolist()), batch["line"][start:end]


def read_gzip_record_blocks(
    spark: SparkSession, path: str, sep: str = ","
) -> DataFrame:
    """Read gzip files as ``block`` rows of about ``BLOCK_BYTES``, each holding a CSV header and complete records."""

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, split_batches in groupby(_iter_lines_by_split(batches), itemgetter(0)):
            for block in _iter_file_blocks(map(itemgetter(1), split_batches), sep):
                yield pa.record_batch({"block": [block]})

    return _read_lines(spark, path).mapInArrow(split_into_blocks, "block binary")


def _chunk_lines(lines: pa.Array, sep: str) -> Iterator[dict]:
    """Yield chunks of about ``BLOCK_BYTES``, with record boundaries for both initial quote states.

    A blank line does not end a record.
    """
    line_sizes = pc.binary_length(lines).to_numpy() + 1
    blank_mask = pc.is_in(lines, pa.array([b"", b"\r"], lines.type)).to_numpy(
        zero_copy_only=False
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(line_sizes) // BLOCK_BYTES, prepend=-1)
    ).tolist()
    for chunk_slice in map(slice, starts, [*starts[1:], len(lines)]):
        chunk = {"content": _join_lines(lines[chunk_slice]) + b"\n"}
        offsets = np.cumsum(line_sizes[chunk_slice])
        for column, inside in {"if_outside": False, "if_inside": True}.items():
            open_quote_mask = ends_inside_quotes(lines[chunk_slice], sep, inside)
            record_ends = offsets[~(open_quote_mask | blank_mask[chunk_slice])]
            chunk[column] = (
                *(record_ends[[0, -1]].tolist() if len(record_ends) else (None, None)),
                bool(open_quote_mask[-1]),
            )
        yield chunk


def _resolve_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Select each chunk's actual record boundaries and add ``seam``, the count of earlier chunks with a boundary.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The current state is therefore the
    value at the latest reset, inverted once for each toggle since.
    """
    toggle_parity_sql = f"count_if(if_outside.left_open AND NOT if_inside.left_open) OVER ({_FILE_ORDER_WINDOW}) % 2 = 1"
    reset_state_sql = "IF(if_outside.left_open = if_inside.left_open, if_inside.left_open != flipped, NULL)"
    record_ends_sql = f"""CASE
        WHEN left_open AND lead(number) OVER ({_FILE_ORDER_WINDOW}) IS NULL THEN raise_error('{_UNCLOSED_QUOTE_ERROR}')
        WHEN lag(left_open) OVER ({_FILE_ORDER_WINDOW}) THEN if_inside ELSE if_outside END"""
    boundary_index_sql = f"count(ends.first_end) OVER ({_FILE_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        chunks.selectExpr("*", f"{toggle_parity_sql} AS flipped")
        .selectExpr(
            "*",
            f"coalesce(last({reset_state_sql}, true) OVER ({_FILE_ORDER_WINDOW}), false) != flipped AS left_open",
        )
        .selectExpr("*", f"{record_ends_sql} AS ends")
        .selectExpr(
            "file",
            "start",
            "number",
            "ends.first_end",
            "ends.last_end",
            f"{boundary_index_sql} AS seam",
        )
    )


def read_splittable_record_blocks(
    spark: SparkSession, path: str, sep: str = ","
) -> DataFrame:
    """Read uncompressed files into the same block format as ``read_gzip_record_blocks``.

    Each file is scanned once in parallel and materialized as chunks. Only the record at each chunk boundary is shuffled
    for reassembly. The first such record in a file is its header.
    """

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_chunks = (
            (split_key, chunk)
            for split_key, lines in _iter_lines_by_split(batches)
            for chunk in _chunk_lines(lines, sep)
        )
        for chunk_idx, ((file_hash, start), chunk) in enumerate(keyed_chunks):
            yield pa.RecordBatch.from_pylist(
                [{"file": file_hash, "start": start, "number": chunk_idx, **chunk}],
                schema,
            )

    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    chunks = stored(
        _read_lines(spark, path).mapInArrow(split_into_chunks, _CHUNK_SCHEMA),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    resolved_chunks = chunks.join(
        stored(_resolve_record_boundaries(chunks)), ["file", "start", "number"]
    )
    head_sql = "substring(content, 1, coalesce(first_end, length(content)))"
    tail_sql = "substring(content, last_end + 1)"
    fragments = resolved_chunks.selectExpr(
        "file",
        "start",
        "number",
        f"stack(2, seam, {head_sql}, seam + 1, {tail_sql}) AS (at, piece)",
    )
    sorted_fragments_sql = (
        "sort_array(collect_list(struct(start, number, piece))).piece"
    )
    concat_expr = expr(
        f"aggregate({sorted_fragments_sql}, X'', (joined, piece) -> concat(joined, piece)) AS records"
    )
    boundary_records = stored(
        fragments.filter("length(piece) > 0").groupBy("file", "at").agg(concat_expr),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    interior_records = resolved_chunks.filter("first_end < last_end").selectExpr(
        "file", "substring(content, first_end + 1, last_end - first_end) AS records"
    )
    headers = broadcast_if_small(
        boundary_records.filter("at = 0").selectExpr("file", "records AS header")
    )
    blocks = interior_records.union(boundary_records.filter("at > 0").drop("at")).join(
        headers, "file"
    )
    return blocks.selectExpr("concat(header, records) AS block")


def parse_blocks(
    blocks: DataFrame, headers: Sequence[str], sep: str = ","
) -> DataFrame:
    """Parse the columns in ``headers`` as strings. Empty fields become null; a wrong field count raises an error."""

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_options = csv.ParseOptions(delimiter=sep, newlines_in_values=True)
        convert_options = csv.ConvertOptions(
            include_columns=headers,
            column_types=dict.fromkeys(headers, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        )
        for block in (
            value.as_buffer() for batch in batches for value in batch["block"]
        ):
            read_options = csv.ReadOptions(use_threads=False, block_size=len(block) + 1)
            yield from csv.read_csv(
                pa.BufferReader(block), read_options, parse_options, convert_options
            ).to_batches()

    return blocks.mapInArrow(
        parse_batches,
        StructType([StructField(header, StringType()) for header in headers]),
    )
