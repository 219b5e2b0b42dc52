"""Helpers for aggregating grouped rows into short dense arrays, sparse ``(slot, value)`` entries and MLlib vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, struct, to_json
from pyspark.sql.types import StructField, StructType


def collect_entries(slot: str, value: str, where: str = "true") -> Column:
    """Aggregate a group's rows into unordered ``(slot, value)`` entries. All three arguments are SQL expressions.

    Rows should already be unique per slot, so that the list size is bounded by the number of slots.
    """
    return expr(
        f"collect_list(IF({where}, named_struct('slot', CAST({slot} AS int), 'value', {value}), NULL))"
    )


def pivot_array(position: str, value: str, length: int, fill: str = "0") -> Column:
    """Pivot a group's values into an array indexed by ``position``. Intended for short arrays, such as buckets."""
    elements = (
        f"coalesce(max(IF({position} = {index}, {value}, NULL)), {fill})"
        for index in range(length)
    )
    return expr(
        f"array({', '.join(elements)})" if length else f"array_repeat(max({value}), 0)"
    )


def pad(values: str, length: int, fill: str = "0") -> Column:
    """Right-pad an array to ``length``. A null array is treated as empty."""
    padded = f"concat({values}, array_repeat({fill}, {length} - size({values})))"
    return expr(f"coalesce({padded}, array_repeat({fill}, {length}))")


def sparse_struct(entries: str, size: int) -> Column:
    """Build a struct of MLlib sparse vector fields from sorted entries, for callers that don't need the UDT."""
    return expr(
        f"named_struct('type', 0, 'size', {size}, 'indices', {entries}.slot, 'values', {entries}.value)"
    )


def sparse_vector(entries: str, size: int) -> Column:
    """Build an MLlib sparse vector from sorted entries. A JSON round trip avoids the need for a Python UDF."""
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(
        to_json(struct(sparse_struct(entries, size).alias("vector"))), schema
    )["vector"]
