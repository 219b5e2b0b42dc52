"""Detect credentials, and distinguish live ones from examples by how many owners in the corpus share them.

Pattern matches are only candidates. A key copied from documentation appears under many unrelated owners, whereas a
leaked key appears under one owner, possibly in many repositories. Candidates are therefore hashed, distinct
repositories and owners are counted per hash across the corpus, and the counts are joined back. The counting shuffles
digests, never candidate plaintext.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from wardline.execution import stored
from wardline.llm.columns import passthrough_columns, named
from wardline.llm.tasks import add_text_columns

LIVE, EXAMPLE, WEAK = "live", "example", "weak"
MASK = "<redacted>"


class Detector(NamedTuple):
    """A regex valid in both RE2 and Python. The candidate value is its last group, or the whole match if it has none.

    Matches are leftmost and non-overlapping. Those with a value shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1


COMMON_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of service tokens, JSON Web Tokens, Authorization headers, URL passwords and PEM keys.
FORMAT_DETECTORS = (
    Detector(
        "service",
        r"\b(?:gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|hf_|npm_|AIza)[\w-]{20,}",
    ),
    Detector("jwt", r"\beyJ[\w.-]{40,}"),
    Detector("bearer", r"\b(?:Bearer|Basic) ([\w.~+/=-]{20,})"),
    Detector("url", r"://[^\s:/@]+:([^\s:/@]+)@", 6),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=]{16,}(?:\s+[A-Za-z0-9+/=]+)*)",
    ),
)
DETECTORS = (*COMMON_DETECTORS, *FORMAT_DETECTORS)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxx|0{8}|12345678",
    re.I,
)

_SPAN_FIELDS = "start: long, end: long, match_start: long, match_end: long"
_CANDIDATE_SCHEMA = f"struct<detector: int, {_SPAN_FIELDS}, digest: binary, entropy: double, placeholder: boolean>"


@dataclass(frozen=True)
class SecretCriteria:
    """Thresholds for classifying candidate values.

    A value is an ``EXAMPLE`` if at least ``example_owners`` owners share it or it matches a placeholder pattern. Any
    other value is ``LIVE`` if its entropy is at least ``min_entropy`` bits per character, and ``WEAK`` otherwise.
    """

    example_owners: int = 3
    min_entropy: float = 3.0

    def verdict(self) -> Column:
        is_example = col("placeholder") | (col("n_owners") >= self.example_owners)
        return (
            when(is_example, EXAMPLE)
            .when(col("entropy") >= self.min_entropy, LIVE)
            .otherwise(WEAK)
        )


def _compute_value_features(value: str) -> tuple[bytes, float, bool]:
    entropy = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)
    return (
        hashlib.sha256(value.encode()).digest(),
        entropy,
        bool(_PLACEHOLDER_PATTERN.search(value)),
    )


def _find_candidates(texts: pa.Array, detectors: Sequence[Detector]) -> list:
    """Return the candidates in each text. RE2 prefilters in linear time, so Python only searches texts that match."""
    candidates = [[] for _ in range(len(texts))]
    for detector_index, detector in enumerate(detectors):
        pattern = re.compile(detector.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(value := match[pattern.groups] or "") >= detector.min_length:
                    candidates[row].append(
                        (
                            detector_index,
                            *match.span(pattern.groups),
                            *match.span(),
                            *_compute_value_features(value),
                        )
                    )
    return [candidates]


def ownership_counts(candidates_df: DataFrame) -> DataFrame:
    """Count ``n_repositories`` and ``n_owners`` per ``digest``. Repositories are distinct by owner and name.

    Each stage groups by fewer columns than the previous one and uses partial aggregation, so even a value found in a
    third of the corpus does not become a hot key.
    """
    repo_counts_df = (
        candidates_df.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return repo_counts_df.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "source",
    owner: str | None = None,
    detectors: Sequence[Detector] = DETECTORS,
    criteria: SecretCriteria = SecretCriteria(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of every candidate in the full text, sorted by start offset and then by detector.

    Each element has the ``start`` and ``end`` character offsets of its value, its ``detector`` and ``kind``, the
    value's ``n_repositories`` and ``n_owners``, and a ``verdict``. ``match_start`` and ``match_end`` span the whole
    match, such as an assignment including its keyword. ``repository`` and ``owner`` are column names. The owner
    defaults to the part of the repository name before the last slash, or the whole name if it has no slash.

    A null or empty text has no secrets. Null counts as one distinct repository or owner. Duplicate rows get the same
    result without inflating the counts, and ids are ignored. An existing ``secrets`` column is overwritten, and empty
    input gives empty output.
    """
    passthrough = passthrough_columns(docs, keep, ["secrets"])
    aliases = [f"column_{i}" for i in range(len(passthrough))]
    repo_col = named(repository).cast("string")
    owner_col = (
        named(owner).cast("string")
        if owner
        else regexp_replace(repo_col, "/[^/]*$", "")
    )
    input_df = docs.select(repo_col, owner_col, "text", *map(named, passthrough)).toDF(
        "repository", "owner", "text", *aliases
    )
    find_candidates = partial(_find_candidates, detectors=detectors)
    scanned_df = add_text_columns(
        input_df,
        find_candidates,
        f"candidates array<{_CANDIDATE_SCHEMA}>",
        ["repository", "owner", *aliases],
    )
    scanned_df = stored(scanned_df.withColumn("row_id", monotonically_increasing_id()))

    candidates_df = scanned_df.select(
        "row_id", "repository", "owner", inline("candidates")
    )
    kind = lit([detector.kind for detector in detectors])[col("detector")].alias("kind")
    verdict_fields = "n_repositories", "n_owners", criteria.verdict().alias("verdict")
    secret = struct(
        "start", "detector", kind, "end", *verdict_fields, "match_start", "match_end"
    )
    secrets_by_row = candidates_df.join(
        stored(ownership_counts(candidates_df)), "digest"
    ).groupBy("row_id")
    secrets_by_row = secrets_by_row.agg(
        sort_array(collect_list(secret)).alias("secrets")
    )

    is_clean = size("candidates") == 0
    matched_df = (
        scanned_df.filter(~is_clean)
        .join(secrets_by_row, "row_id")
        .select(*aliases, "secrets")
    )
    return matched_df.union(scanned_df.filter(is_clean).select(*aliases, array())).toDF(
        *passthrough, "secrets"
    )


def _mask_spans(text: str, spans: Sequence[dict], mask: str) -> tuple[str, int]:
    unmasked_parts, position = [], 0
    for span in spans:
        if span["start"] > position or not unmasked_parts:
            unmasked_parts.append(text[position : span["start"]])
        position = max(position, span["end"])
    return mask.join([*unmasked_parts, text[position:]]), len(unmasked_parts)


def _redact(
    texts: pa.Array, secrets: pa.Array, verdicts: Sequence[str], mask: str
) -> list:
    has_secrets = pc.greater(pc.list_value_length(secrets), 0).fill_null(False)
    counts, redacted_texts = [0] * len(texts), []
    for row in pc.indices_nonzero(has_secrets).to_pylist():
        spans = [
            secret for secret in secrets[row].as_py() if secret["verdict"] in verdicts
        ]
        text, counts[row] = _mask_spans(texts[row].as_py(), spans, mask)
        redacted_texts.append(text)
    return [
        pc.replace_with_mask(texts, has_secrets, pa.array(redacted_texts, texts.type)),
        counts,
    ]


def redact_secrets(
    scanned_df: DataFrame,
    verdicts: Sequence[str] = (LIVE, WEAK),
    mask: str = MASK,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Replace values that have one of ``verdicts`` with ``mask``. Expects ``scan_secrets`` output including ``text``.

    By default only examples are left unredacted, since a weak password may still be valid. Overlapping or adjacent
    values share one mask. ``n_redacted`` counts the masks and overwrites any existing column of that name. ``secrets``
    is dropped because its offsets are no longer valid.

    Rows of any length are processed independently, without a shuffle. Null, empty and secret-free texts pass through
    unchanged, duplicate rows are preserved, and empty input gives empty output.
    """
    if unknown := set(verdicts) - {LIVE, EXAMPLE, WEAK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    redact = partial(_redact, verdicts=verdicts, mask=mask)
    passthrough = passthrough_columns(scanned_df, keep, ["secrets"])
    return add_text_columns(
        scanned_df,
        redact,
        "text string, n_redacted long",
        passthrough,
        also=["secrets"],
    )
