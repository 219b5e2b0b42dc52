"""Regex patterns for splitting free text into sentences and clauses and for matching whole phrases."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace

WHITESPACE = " \t\r\n"
_WHITESPACE_PATTERN = r"[ \t\r\n]"

SENTENCE_END = rf"{_WHITESPACE_PATTERN}(?<=[.!?]{_WHITESPACE_PATTERN})"
CLAUSE_END = rf"[;.!?](?:(?<=;)|{_WHITESPACE_PATTERN})"

# Java lookbehind only steps by whole code points if the pattern itself contains a supplementary (non-BMP) character.
_WORD_CHARACTER = "[\\p{L}\\p{Nd}\N{MATHEMATICAL BOLD CAPITAL A}]"
_NEVER_MATCH = "(?!)"


def phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex matching any phrase as whole words, ignoring ASCII case and allowing any whitespace between words.

    If one phrase is a prefix of another, the longer one takes precedence.
    """
    sorted_phrases = sorted(set(phrases), key=lambda phrase: (-len(phrase), phrase))
    if not sorted_phrases:
        return _NEVER_MATCH
    alternatives = "|".join(
        f"{_WHITESPACE_PATTERN}+".join(map(re.escape, phrase.split()))
        for phrase in sorted_phrases
    )
    return f"(?<!{_WORD_CHARACTER})(?i:{alternatives})(?!{_WORD_CHARACTER})"


def strip(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def normalize_phrase(match: Column) -> Column:
    """Lowercase a ``phrase_pattern`` match and collapse its whitespace to single spaces."""
    return lower(regexp_replace(match, f"{_WHITESPACE_PATTERN}+", " "))
