"""Tests for secret scanning and redaction. All credentials here are fake and grant no access."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import collect_by_key, read_rows, write_corpus
from tests.support import make_df, rows
from wardline.llm import jobs
from wardline.llm.secret_scan import SecretCriteria, redact_secrets, scan_secrets

DOCS_SCHEMA = "doc_id long, source string, text string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
KINDS = [*REFERENCE_PATTERNS, "live"]


def random_token(seed, length=24):
    return "".join(
        random.Random(seed).choices("GHJKLMNPQRSTUVWghjkmnpqrstuvw23456789", k=length)
    )


def reference_spans(text):
    return sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def findings(scanned_df, *fields):
    return rows(
        scanned_df.selectExpr("doc_id", "text", "inline(secrets)").selectExpr(
            "doc_id", *fields
        )
    )


def test_job_reports_every_reference_regex_match(spark, corpus_dir, tmp_path):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "Q7" * 4,
        "0a1b2c",
        "f" * 17,
    ]
    fragments += [*"==::  \"'\n😀é", "token="]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(500)
    ]
    texts += [
        "token=token = abcdefg",
        "secret:abcde secret:abcdef",
        f"AKIA{'Z' * 15} AKIA{'Z' * 16}",
        "a" * 23,
    ]
    docs = read_rows(corpus_dir, "documents") + [
        {"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)
    ]
    result = collect_by_key(
        jobs.secret_findings(spark, write_corpus(tmp_path, documents=docs))
    )
    assert len(result) == len(docs) and any(
        "live:" in row["spans"] for row in result.values()
    )
    for doc in docs:
        row, base_spans = result[doc["doc_id"]], [
            span for *_, span in reference_spans(doc["text"])
        ]
        spans = list(filter(None, row["spans"].split(",")))
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            " ".join(base_spans).count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [span for span in spans if not span.startswith("live")] == base_spans
        sort_keys = [
            (int(start), KINDS.index(kind))
            for kind, start, _ in (span.split(":") for span in spans)
        ]
        assert sort_keys == sorted(sort_keys) and len(set(spans)) == len(spans)


def test_assignment_span_includes_keyword_and_sorts_by_keyword_offset(spark, tmp_path):
    expected_by_text = {
        "😀 password = 'aaaaaab'": "assign:2:21",
        f"AKIA{'Z' * 16}TOKEN={'f' * 24}": "access:0:25,assign:20:50,hex:26:50",
    }
    docs = [{"doc_id": n, "text": text} for n, text in enumerate(expected_by_text)]
    result = collect_by_key(
        jobs.secret_findings(spark, write_corpus(tmp_path, documents=docs))
    )
    for n, spans in enumerate(expected_by_text.values()):
        assert (result[n]["spans"], result[n]["base_sha256"]) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = random_token("manual")
    leaked_token = random_token("leaked")
    records = [(n, f"owner{n}/app", f"token: {example_token}") for n in range(3)]
    records += [
        (n, f"owner0/app{n % 4}", f"PASSWORD = '{leaked_token}'") for n in range(3, 9)
    ]
    records += [
        (9, "owner1/app", "secret=aaaaaab"),
        (10, "owner1/app", f"api_key=your_{random_token('hint')}"),
    ]
    docs = make_df(spark, DOCS_SCHEMA, *records).repartition(4)
    assert findings(scan_secrets(docs), "n_repositories", "n_owners", "verdict") == [
        *((n, 3, 3, "example") for n in range(3)),
        *((n, 4, 1, "live") for n in range(3, 9)),
        (9, 1, 1, "weak"),
        (10, 1, 1, "example"),
    ]
    by_repository_df = scan_secrets(
        docs, owner="source", criteria=SecretCriteria(example_owners=4)
    )
    assert findings(by_repository_df, "verdict")[2:4] == [(2, "live"), (3, "example")]


def test_extracts_values_from_additional_secret_formats(spark):
    cases = {
        "service": ("key ", f"ghp_{random_token(0, 36)}", "."),
        "jwt": ("(", f"eyJ{random_token(1)}.{random_token(2)}.{random_token(3)}", ")"),
        "bearer": ("Authorization: Bearer ", random_token(4), "\n"),
        "url": ("😀 db://admin:", random_token(5), "@db.example/x"),
        "private_key": (
            "-----BEGIN PRIVATE KEY-----\n",
            f"{random_token(6, 64)}\n{random_token(7, 8)}",
            "\n-----END",
        ),
    }
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        *((n, "a", "".join(parts)) for n, parts in enumerate(cases.values())),
    )
    actual = findings(
        scan_secrets(docs), "kind", "substring(text, start + 1, end - start)", "verdict"
    )
    assert actual == [
        (n, kind, value, "live")
        for n, (kind, (_, value, _)) in enumerate(cases.items())
    ]


def test_owner_count_ignores_duplicate_rows_and_treats_null_as_one_owner(spark):
    text = f"token={random_token(0)}"
    records = [
        (None, None, text),
        (None, None, "clean"),
        (1, None, text),
        (2, "a", text),
        (3, "a", None),
    ]
    scanned_df = scan_secrets(make_df(spark, DOCS_SCHEMA, *records, *records))
    expected = [(None, []), (None, [2]), (1, [2]), (2, [2]), (3, [])]
    assert rows(scanned_df, "doc_id", "secrets.n_owners") == [
        row for row in expected for _ in range(2)
    ]


@pytest.mark.parametrize("filler", ["é token ", "://a:b", "abcdef0123456789abcdef0 "])
def test_finds_secret_after_20mb_of_partial_matches(spark, filler):
    prefix = filler * (20_000_000 // len(filler)) + "\n"
    scanned_df = scan_secrets(
        make_df(spark, DOCS_SCHEMA, (1, "a", f"{prefix}secret={random_token(0)}")),
        keep=[],
    )
    assert rows(scanned_df, "secrets.start", "secrets.end") == [
        ([len(prefix) + 7], [len(prefix) + 31])
    ]


def test_redaction_masks_single_owner_secrets_and_preserves_examples(spark):
    example_text = f"token: {random_token('manual')}"
    multi_kind_secret = f"AKIA{'Q7' * 8}{'0a1b2c3d4e5f' * 2}"
    expected_by_text = {
        f"😀 secret='{random_token(0)}', {example_text}; passwd=aaaaaab": (
            f"😀 secret='#', {example_text}; passwd=#",
            2,
        ),
        f"{multi_kind_secret} api_key={multi_kind_secret}": ("# api_key=#", 2),
        "é " * 2_000_000
        + f"token={random_token(1)}": ("é " * 2_000_000 + "token=#", 1),
        **{
            text: (text, 0)
            for text in (example_text, f"{example_text} again", "clean", "", None)
        },
    }
    records = [(n, f"owner{n}", text) for n, text in enumerate(expected_by_text)]
    docs = make_df(spark, DOCS_SCHEMA, *records, records[0]).selectExpr(
        "*", "'mine' AS n_redacted"
    )
    redacted_df = redact_secrets(scan_secrets(docs), mask="#")
    expected = [
        (n, f"owner{n}", *result) for n, result in enumerate(expected_by_text.values())
    ]
    assert redacted_df.columns == ["doc_id", "source", "text", "n_redacted"] and rows(
        redacted_df
    ) == [expected[0], *expected]
    assert rows(redact_secrets(scan_secrets(make_df(spark, DOCS_SCHEMA)))) == []
    with pytest.raises(ValueError, match="unknown verdicts"):
        redact_secrets(redacted_df, verdicts=["leaked"])


def test_redacted_corpus_contains_only_example_secrets(spark, large_dir):
    scanned_df = scan_secrets(jobs.read_table(spark, large_dir, "documents"))
    before, after = (
        findings(df, "verdict")
        for df in (scanned_df, scan_secrets(redact_secrets(scanned_df)))
    )
    assert "live" in dict(before).values() and after == [
        finding for finding in before if finding[1] == "example"
    ]
