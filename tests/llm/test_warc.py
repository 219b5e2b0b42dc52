import base64
import gzip
import hashlib
import io
import re
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_key, read_rows
from tests.support import make_df, physical_plan, rows
from wardline.llm import jobs
from wardline.llm.capture_index import merge_runs, url_key
from wardline.llm.warc import parse_archive, read_archives, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)


@given(st.text())
def test_url_key_is_printable_ascii_without_spaces(url):
    assert re.fullmatch("[!-~]+", url_key(url))


def test_equivalent_urls_normalize_to_same_key():
    variants = [
        "https://www.Example.com:443/a/?y=1&x=2#z",
        "http://me@example.com/a?x=2&y=1",
        "example.com/A?x=2&y=1",
    ]
    assert set(map(url_key, variants)) == {"com,example)/a?x=2&y=1"}
    assert url_key("http://example.com:8080") == "com,example:8080)/"


def test_first_page_per_payload_is_response_and_duplicates_are_revisits(
    spark, corpus_dir
):
    records = jobs.archived_pages(spark, corpus_dir)
    assert "Broadcast" not in physical_plan(records)
    result = collect_by_key(records, "page_id")
    first_id_by_payload = {}
    for page in sorted(
        read_rows(corpus_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        row = result.pop(page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), digest)
        assert row["record_type"] == (
            "revisit" if payload in first_id_by_payload else "response"
        )
        assert row["refers_to"] == first_id_by_payload.get(payload)
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert not result


def test_index_is_sorted_by_url_and_timestamp_and_locates_records(spark, tmp_path):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    # Synthetic captures, skewed so that half share one URL. The payloads mimic WARC record delimiters.
    captures = [
        (
            n,
            f"http://site{n % 2 and n % 7}.example",
            f"é{n % 50}\r\n\r\nWARC/1.1\r\n",
            start + timedelta(n * 37 % 211),
        )
        for n in range(200)
    ]
    pages = make_df(spark, f"{PAGES_SCHEMA}, seen timestamp", *captures).repartition(3)
    index = write_archives(
        pages, str(tmp_path), "seen", archive_bytes=6000, captures_per_part=20
    )
    entries = index.orderBy("index_part", "index_position").collect()
    expected = sorted(
        (url_key(url), f"{captured_at:%Y%m%d%H%M%S}", page_id)
        for page_id, url, _, captured_at in captures
    )
    assert [
        (entry.url_key, entry.timestamp, entry.page_id) for entry in entries
    ] == expected
    assert len({entry.archive for entry in entries}) > 8
    assert (
        len(
            {
                entry.index_part
                for entry in entries
                if entry.url_key == "example,site0)/"
            }
        )
        > 2
    )

    records = {
        entry.page_id: gzip.decompress(
            (tmp_path / "archives" / entry.archive).read_bytes()[
                entry.offset : entry.offset + entry.length
            ]
        )
        for entry in entries
    }
    assert records[3].endswith(f"{captures[3][2]}\r\n\r\n".encode())
    assert (
        re.search(b"WARC-Refers-To: (.*)", records[53])[1]
        == re.search(b"WARC-Record-ID: (.*)", records[3])[1]
    )

    (tmp_path / "archives" / "left-by-a-lost-task.warc.gz").write_bytes(
        gzip.compress(records[3])
    )
    assert rows(
        read_archives(spark, str(tmp_path)), "page_id", "refers_to", "payload"
    ) == [
        (
            (page_id, None, html.encode())
            if page_id < 50
            else (page_id, page_id % 50, None)
        )
        for page_id, _, html, _ in captures
    ]
    with pytest.raises(ValueError, match="digest"):
        list(
            parse_archive(
                io.BytesIO(
                    gzip.compress(records[3].replace("é3".encode(), "é4".encode()))
                )
            )
        )
    with pytest.raises(EOFError):
        list(parse_archive(io.BytesIO(gzip.compress(records[3])[:-9])))


def test_tied_page_ids_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        (None, "a", "long"),
        (1, "b", "long"),
        (1, None, "long"),
        (2, "c", "x"),
        (3, "c", "x"),
    )
    index = write_archives(pages, str(tmp_path), min_revisit_bytes=2)
    assert rows(index, "page_id", "record_type") == [
        (None, "revisit"),
        *((page_id, "response") for page_id in (1, 1, 2, 3)),
    ]


def test_index_is_independent_of_parallelism_and_splits_long_url_across_parts(
    spark, tmp_path, monkeypatch
):
    def get_index_positions(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        pages = make_df(
            spark,
            PAGES_SCHEMA,
            *((n, f"http://a.example/{'x' * 3000}", str(n)) for n in range(900)),
        )
        index = write_archives(
            pages.repartition(parallelism),
            str(tmp_path / str(parallelism)),
            captures_per_part=200,
        )
        return rows(index, "page_id", "index_part", "index_position")

    baseline = get_index_positions(2)
    assert baseline == get_index_positions(5) and {
        part for _, part, _ in baseline
    } == set(range(5))
