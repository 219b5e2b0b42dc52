"""Deterministic ids for codes and categories. Ids are assigned in sorted value order, independent of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import IntegralType

from wardline import execution
from wardline.execution import collect_if_small, literal_frame, stored
from wardline.functions.literals import quoted
from wardline.operators.ordering import number_rows
from wardline.settings import MEASUREMENT_MODALITIES

PADDING = "<PAD>"
CODE_PADDING = "zero_pad"
# Gender ids follow this fixed order in every dataset.
GENDERS = ("M", "F")

# SQL expression for the numeric item id of a measurement row in a series; null for other modalities.
NUMERIC_ITEM_ID = (
    f"IF(modality IN {MEASUREMENT_MODALITIES!r}, try_cast(code AS bigint), NULL)"
)

_SCHEMA = "kind string, token string, id int"


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping for each kind of code or category.

    ``table`` has the columns ``kind``, ``token`` (string) and ``id``. Ids start at 1 within each kind; 0 is reserved
    for padding. ``listing`` is a driver-side copy of the rows, or None if the table is too large to broadcast.
    """

    table: DataFrame
    sizes: dict[str, int]
    listing: pa.Table | None

    @classmethod
    def from_table(cls, saved_table: DataFrame) -> Vocabulary:
        """Load a vocabulary from a saved ``with_padding`` table."""
        table = saved_table.filter("id > 0").select("kind", "token", "id")
        arrow_table = collect_if_small(table)
        if arrow_table is None:
            return cls(table, dict(table.groupBy("kind").count().collect()), None)
        return cls.from_listing(saved_table.sparkSession, arrow_table)

    @classmethod
    def from_listing(cls, spark: SparkSession, listing: pa.Table) -> Vocabulary:
        return cls(
            literal_frame(spark, listing, _SCHEMA),
            dict(Counter(listing["kind"].to_pylist())),
            listing,
        )

    def size(self, *kinds: str) -> int:
        return sum(self.sizes.get(kind, 0) for kind in kinds)

    def offsets(self, kinds: Sequence[str]) -> dict[str, int]:
        """Return each kind's start offset when the kinds are concatenated in order."""
        return {kind: self.size(*kinds[:index]) for index, kind in enumerate(kinds)}

    def feature_names(self, *kinds: str) -> DataFrame:
        """Return the ``slot``, ``token`` and ``feature`` name (``<kind>_<token>``) for the concatenated kinds."""
        offsets = ", ".join(
            f"{quoted(kind)}, {offset}" for kind, offset in self.offsets(kinds).items()
        )
        df = self.table.filter(col("kind").isin(*kinds))
        return df.selectExpr(
            f"map({offsets})[kind] + id - 1 AS slot",
            "token",
            "concat(kind, '_', token) AS feature",
        )

    def encode(
        self, events: DataFrame, kind: str, output_col: str = "id", how: str = "inner"
    ) -> DataFrame:
        """Add each row's ``code`` id. Rows with unknown codes are dropped, or get a null id if ``how`` is ``left``."""
        return events.join(
            self._ids_for(events, [kind]).selectExpr("code", f"id AS {output_col}"),
            "code",
            how,
        )

    def encode_attribute(self, samples: DataFrame, name: str) -> DataFrame:
        """Encode column ``name`` as ``<name>_id`` using the kind of the same name. Null and unknown values get 0."""
        encoded = self.encode(
            samples.withColumn("code", col(name)), name, f"{name}_id", how="left"
        )
        return encoded.drop("code").fillna(0, f"{name}_id")

    def encode_series(self, series: DataFrame, modalities: Sequence[str]) -> DataFrame:
        """Filter to the given modalities and add the ``id`` of each row's ``code``."""
        return series.join(self._ids_for(series, modalities), ["modality", "code"])

    def with_padding(self, kinds: Sequence[str]) -> DataFrame:
        """Return the table used by models, including the fixed gender ids and ``PADDING`` as id 0 of every kind."""
        reserved = [
            ("gender", token, token_id) for token_id, token in enumerate(GENDERS, 1)
        ]
        reserved += [(kind, PADDING, 0) for kind in (*kinds, "gender")]
        return self.table.unionByName(
            literal_frame(self.table.sparkSession, reserved, _SCHEMA)
        )

    def _ids_for(self, events: DataFrame, kinds: Sequence[str]) -> DataFrame:
        code_sql = f"try_cast(token AS {events.schema['code'].dataType.simpleString()}) AS code"
        ids = self.table.filter(
            f"kind IN ({', '.join(map(quoted, kinds))})"
        ).selectExpr("kind AS modality", code_sql, "id")
        return ids if self.listing is None else broadcast(ids)


def build_vocabulary(
    codes: dict[str, DataFrame] | None = None,
    series: DataFrame | None = None,
    samples: DataFrame | None = None,
    attributes: Sequence[str] = (),
) -> Vocabulary:
    """Assign ids from 1 to each kind's distinct non-null values, sorting numbers numerically and strings by code point.

    The kinds are the keys of ``codes``, the modalities of ``series``, and the ``attributes`` columns of ``samples``.
    Measurement item ids sort numerically even if the series stores codes as strings.
    Small vocabularies are deduplicated and indexed in one query; larger ones use range-partitioned row numbering.
    """

    def select_values(
        df: DataFrame, kind_sql: str, column: str, numeric_key_sql: str = "NULL"
    ) -> DataFrame:
        is_integral = isinstance(df.schema[column].dataType, IntegralType)
        number_sql, string_sql = (
            (column, "NULL") if is_integral else (numeric_key_sql, column)
        )
        exprs = (
            f"{kind_sql} AS kind",
            f"CAST({number_sql} AS bigint) AS number",
            f"CAST({string_sql} AS string) AS word",
        )
        return df.filter(f"{column} IS NOT NULL").selectExpr(*exprs)

    value_dfs = [
        select_values(df, quoted(kind), "code") for kind, df in (codes or {}).items()
    ]
    value_dfs += (
        []
        if series is None
        else [select_values(series, "modality", "code", NUMERIC_ITEM_ID)]
    )
    value_dfs += [select_values(samples, quoted(name), name) for name in attributes]
    distinct_values = reduce(DataFrame.union, value_dfs).distinct()
    columns = ("kind", "coalesce(word, CAST(number AS string)) AS token")

    id_sql = "row_number() OVER (PARTITION BY kind ORDER BY number, word) AS id"
    arrow_table = collect_if_small(
        distinct_values.limit(execution.SMALL_ROWS + 1).selectExpr(*columns, id_sql)
    )
    if arrow_table is not None:
        return Vocabulary.from_listing(distinct_values.sparkSession, arrow_table)

    indexed = number_rows(distinct_values, ["kind", "number", "word"]).rows
    kind_ranges = indexed.groupBy("kind").agg(F.min("place"), count("place")).collect()
    offset_sql = f"map({', '.join(f'{quoted(kind)}, {start}L' for kind, start, _ in kind_ranges)})[kind]"
    table = stored(
        indexed.selectExpr(*columns, f"CAST(place - {offset_sql} + 1 AS int) AS id")
    )
    return Vocabulary(table, {kind: size for kind, _, size in kind_ranges}, None)


def empty_code_vocabulary(spark: SparkSession) -> DataFrame:
    """Return a ``code, id`` table containing only the padding code."""
    return literal_frame(spark, [(CODE_PADDING, 0)], "code string, id int")


def extend_vocabulary(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Append unseen codes from ``events`` to a ``code, id`` table, flagging them with ``is_new``.

    Existing codes keep their ids so that trained models stay valid. New ids continue from the current maximum.
    """
    new_vocabulary = build_vocabulary(
        {"code": events.select("code").distinct().join(existing, "code", "left_anti")}
    )
    (max_id,) = existing.selectExpr("coalesce(max(id), 0)").first()
    new_codes = new_vocabulary.table.selectExpr(
        "token AS code", f"id + {max_id} AS id", "true AS is_new"
    )
    return existing.selectExpr("code", "id", "false AS is_new").unionByName(new_codes)
