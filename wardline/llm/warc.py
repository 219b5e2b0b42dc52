"""Write, index and read WARC 1.1 archives with one gzip member per record.

An archive folder contains ``archives/``, the sorted index ``runs`` produced by the write tasks, and the merged
``index``. Each task attempt writes its own files and Spark commits the runs of only one attempt, so the runs act as a
manifest of committed archives. Orphaned archives from a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    unix_seconds,
    when,
)

from wardline.execution import stored
from wardline.llm import shared_files
from wardline.llm.capture_index import (
    CAPTURES_PER_PART,
    MISSING_VALUE,
    escape_url,
    merge_capture_index,
    url_key,
)
from wardline.llm.columns import named, nulls_last_key
from wardline.llm.tasks import CHUNK_BYTES, map_batches, configure_session
from wardline.sources import files

MAX_ARCHIVE_BYTES = 256 << 20
MAX_ARCHIVE_RECORDS = 200_000
LINES_PER_BLOCK = 4096
COMPRESSION_LEVEL = 3

# Defined by the WARC 1.1 standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = """archive string, offset long, length long, record_type string, page_id long, url string,
    captured_at string, payload_bytes long, payload_digest string, refers_to long, payload binary"""


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a gzip member, omitting headers whose value is None."""
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def _get_capture_metadata(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record ID, target URI and date. The ID is deterministic, so revisits can recompute it."""
    target_uri = escape_url(capture["url"] or "") or "about:blank"
    date = (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {date} {capture['page_id']} {digest}"
    )
    return f"<{record_id.urn}>", target_uri, date


def _build_capture_record(page: dict) -> tuple[bytes, list]:
    """Build a page's WARC record and the index fields that do not depend on its file location."""
    digest = base64.b32encode(page["sha1"]).decode()
    record_id, target_uri, date = _get_capture_metadata(page, digest)
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if original := page["original"]:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers |= dict(zip(header_names, _get_capture_metadata(original, digest)))
        headers |= {
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Profile": REVISIT_PROFILE,
        }
    else:
        block += page["payload"]
    timestamp = "".join(filter(str.isdigit, date))
    return _build_gzip_member(headers, block), [
        url_key(page["url"]),
        timestamp,
        page["page_id"],
        headers["WARC-Type"],
        digest,
    ]


def _build_warcinfo_record(filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: wardline\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_archives(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[list]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        index_lines = []
        with shared_files.create(f"{folder}/archives/{filename}") as stream:
            offset = stream.write(_build_warcinfo_record(filename))
            for page in chain([first_page], pages):
                member, fields = _build_capture_record(page)
                fields += [filename, offset, len(member)]
                index_lines.append(
                    " ".join(
                        MISSING_VALUE if field is None else str(field)
                        for field in fields
                    )
                )
                offset += stream.write(member)
                if offset >= archive_bytes or len(index_lines) == MAX_ARCHIVE_RECORDS:
                    break
        for block_id, block in enumerate(batched(sorted(index_lines), LINES_PER_BLOCK)):
            yield [[filename], [block_id], [block]]


def _mark_revisits(
    pages_df: DataFrame, captured_at_col: str | None, min_revisit_bytes: int
) -> DataFrame:
    """Return pages with their payload, its SHA-1 digest and, for revisits, the ``original`` capture."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    epoch_seconds = (
        unix_seconds(named(captured_at_col).cast("timestamp"))
        if captured_at_col
        else lit(None)
    )
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(epoch_seconds, lit(0)).cast("long").alias("seconds"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
    )
    capture = struct(
        nulls_last_key("page_id").alias("rank"), "seconds", "url", "page_id"
    )
    # Keep only duplicated payloads. Once materialized, the table is broadcast if small and shuffled otherwise.
    duplicates_df = stored(
        captures_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(capture).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = struct(capture["rank"], "seconds") > struct(
        "original.rank", "original.seconds"
    )
    return captures_df.join(duplicates_df, "sha1", "left").withColumn(
        "original", when(is_revisit, col("original"))
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at_col: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
    captures_per_part: int = CAPTURES_PER_PART,
) -> DataFrame:
    """Archive (page_id, url, html) rows in a new ``folder`` on shared storage and return the merged capture index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The first row by ``page_id`` (nulls last), then capture
    time, is written as a response and the others as revisits of it. Rows tied for first are all written as responses.

    ``captured_at_col`` names a timestamp column; if it is omitted or its value is null, the Unix epoch is used. A null
    ``html`` becomes an empty payload. A null URL is written as ``about:blank`` and indexed under a null key. Empty
    input produces no archives and an empty index. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    if files.list_directory(spark, folder):
        raise FileExistsError(folder)
    configure_session(spark)
    write_partition = partial(
        _write_archives,
        folder=files.get_qualified_uri(spark, folder),
        archive_bytes=archive_bytes,
    )
    captures_df = _mark_revisits(pages_df, captured_at_col, min_revisit_bytes)
    runs_df = map_batches(
        captures_df, write_partition, "archive string, block int, lines array<string>"
    )
    runs_df.write.parquet(f"{folder}/runs")
    index_df = merge_capture_index(
        spark.read.schema(runs_df.schema).parquet(f"{folder}/runs"), captures_per_part
    )
    index_df.write.parquet(f"{folder}/index")
    return spark.read.schema(index_df.schema).parquet(f"{folder}/index")


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(1 << 14):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := buffer or stream.read(1 << 14)):
                raise EOFError(f"the archive ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(data))
            buffer = decompressor.unused_data
            length += len(data) - len(buffer)
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def parse_archive(stream: BinaryIO) -> Iterator[tuple]:
    """Yield an archive's response and revisit records. Raise ``ValueError`` on a payload digest mismatch."""
    for offset, length, record in _iter_gzip_members(stream):
        headers, body = _parse_message(record)
        record_type = headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = _parse_message(body[: int(headers["content-length"])])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if record_type == "revisit":
            payload_size = int(http_headers["content-length"])
            payload = None
        elif base64.b32decode(digest) == hashlib.sha1(payload).digest():
            payload_size = len(payload)
        else:
            raise ValueError(
                f"the payload of the record at byte {offset} does not match its digest"
            )
        raw_ids = (
            headers.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
        )
        page_id, refers_to = (int(raw_id) if raw_id else None for raw_id in raw_ids)
        url = headers["warc-target-uri"]
        date = headers["warc-date"]
        yield offset, length, record_type, page_id, url, date, payload_size, digest, refers_to, payload


def _read_archives(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for filename in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        with pa.input_stream(
            shared_files.read(f"{folder}/archives/{filename}"), None, CHUNK_BYTES
        ) as stream:
            for record in parse_archive(stream):
                rows.append((filename, *record))
                buffered_bytes += record[1] + len(record[-1] or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive folder into one row per response or revisit record, using one task per archive.

    For a revisit, ``payload`` is null, ``payload_bytes`` and ``payload_digest`` describe the full payload, and
    ``refers_to`` is the page ID of the response that stores it.
    """
    filenames_df = stored(
        spark.read.schema("archive string").parquet(f"{folder}/runs").distinct()
    )
    partitioned_df = filenames_df.repartitionByRange(
        max(filenames_df.count(), 1), "archive"
    )
    # Hint a sort-merge join: Spark estimates the output size from the small filename list and would broadcast it.
    return map_batches(
        partitioned_df,
        partial(_read_archives, folder=files.get_qualified_uri(spark, folder)),
        _RECORD_SCHEMA,
    ).hint("merge")
