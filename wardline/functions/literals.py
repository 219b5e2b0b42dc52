"""Helpers for safely embedding data and config values as literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

# Escape dollar signs so that Spark doesn't apply variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(value: str | None) -> str:
    """Return an escaped SQL string literal, or a typed NULL for ``None``."""
    return "CAST(NULL AS string)" if value is None else f"'{value.translate(_ESCAPES)}'"


def position_in_list_sql(values: Sequence[str], column: str) -> str:
    """Return SQL for the 1-based position of a column's value in a short list, or 0 if it is null or not found."""
    array_sql = f"CAST(array({', '.join(map(quoted, values))}) AS array<string>)"
    return f"coalesce(CAST(array_position({array_sql}, CAST({column} AS string)) AS int), 0)"
