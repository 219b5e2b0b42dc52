"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    split,
    transform,
)

WHITESPACE = r"\x20\x09-\x0D"
IDENTITY_COLUMNS = ("doc_key", "text_key")

_MAX_ID = 2**63 - 1


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots aren't parsed as nested fields."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    docs: DataFrame, keep: Sequence[str] | None, added_columns: Iterable[str]
) -> list[str]:
    """Return the columns in ``keep`` (all input columns if ``None``), excluding any replaced by ``added_columns``."""
    replaced = {name.lower() for name in added_columns}
    return [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in replaced
    ]


def nulls_last_key(id_column: str) -> Column:
    return coalesce(col(id_column).cast("long"), lit(_MAX_ID))


def identity_columns() -> list[Column]:
    """Build ``IDENTITY_COLUMNS``: non-null keys that order documents by id and distinguish texts with the same id."""
    return [nulls_last_key("doc_id").alias("doc_key"), F.hash("text").alias("text_key")]


def split_words(text: Column, separators: str = WHITESPACE) -> Column:
    """Split text into non-empty tokens on the regex character class ``separators``. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{separators}]+"), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would otherwise recompute it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold_index``. Null for null ids."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold_index
