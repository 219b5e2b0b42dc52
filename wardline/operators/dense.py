"""Collect cells into sparse entries per visit, and convert those entries to dense, vocabulary-width arrays.

These are the only operators that run outside the JVM. Spark evaluates lists and array lambdas element by element,
whereas Arrow and NumPy process a whole batch in one vectorized call.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructField, StructType

# Number of dense elements to materialize at a time, regardless of the input batch size.
_ELEMENTS_PER_BATCH = 4_000_000

# Spark sizes tasks by their sparse input, but their runtime scales with the number of dense elements they write.
ELEMENTS_PER_TASK = 1 << 25


class FeatureMatrix(NamedTuple):
    """A dense matrix: ``rows`` has key columns and a ``cells`` array; ``names`` maps each ``slot`` to its ``feature``."""

    rows: DataFrame
    names: DataFrame


def estimate_num_partitions(
    samples: DataFrame, shapes: dict[str, tuple[int, ...]]
) -> int:
    """Estimate the partition count for ``sparse_to_dense`` with these shapes, as a multiple of the core count."""
    num_cores = samples.sparkSession.sparkContext.defaultParallelism
    elements_per_row = sum(map(math.prod, shapes.values()))
    return num_cores * (
        samples.count() * elements_per_row // (num_cores * ELEMENTS_PER_TASK) + 1
    )


def collect_sparse_entries(
    cells: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Collect each visit's unordered ``(slot, value)`` entries into ``columns``, ready to join with the samples.

    ``cells`` has ``visit_id``, ``part`` (an index into ``columns``), ``slot`` and ``value``. Each batch is
    pre-aggregated before the shuffle, so Spark handles one row per visit and part rather than one per cell.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch.sort_by("slot")).group_by(
                ["visit_id", "part"], use_threads=False
            )
            aggregated = grouped.aggregate([("slot", "list"), ("value", "list")])
            yield from aggregated.select(
                ["visit_id", "part", "slot_list", "value_list"]
            ).to_batches()

    visit_id_type, value_type = (
        cells.schema[name].dataType.simpleString() for name in ("visit_id", "value")
    )
    typed = cells.selectExpr(
        "visit_id", "int(part) AS part", "int(slot) AS slot", "value"
    )
    preaggregated = typed.mapInArrow(
        aggregate_batches,
        f"visit_id {visit_id_type}, part int, slot_list array<int>, value_list array<{value_type}>",
    )
    agg_exprs, entry_exprs = [], []
    for part, name in enumerate(columns):
        agg_exprs.append(
            expr(
                f"collect_list(IF(part = {part}, struct(slot_list, value_list), NULL)) AS {name}"
            )
        )
        zipped = f"arrays_zip(flatten({name}.slot_list), flatten({name}.value_list))"
        entry_exprs.append(
            f"CAST({zipped} AS array<struct<slot: int, value: {value_type}>>) AS {name}"
        )
    repartitioned = (
        preaggregated.repartition(num_partitions, "visit_id")
        if num_partitions
        else preaggregated.repartition("visit_id")
    )
    return (
        repartitioned.groupBy("visit_id")
        .agg(*agg_exprs)
        .selectExpr("visit_id", *entry_exprs)
        .hint("merge")
    )


def sparse_to_dense(df: DataFrame, shapes: dict[str, tuple[int, ...]]) -> DataFrame:
    """Convert each ``(slot, value)`` entry column in ``shapes`` to a zero-filled nested array of the given shape.

    Slots are flat indices in row-major order. A null list produces all zeros.
    """
    rows_per_batch = max(
        1, _ELEMENTS_PER_BATCH // max(1, sum(map(math.prod, shapes.values())))
    )

    def densify_column(entry_lists: pa.Array, shape: tuple[int, ...]) -> pa.Array:
        slots, values = (
            child.to_numpy(zero_copy_only=False)
            for child in entry_lists.flatten().flatten()
        )
        matrix = np.zeros((len(entry_lists), math.prod(shape)), values.dtype)
        matrix[
            np.repeat(
                np.arange(len(entry_lists)), entry_lists.value_lengths().fill_null(0)
            ),
            slots,
        ] = values
        nested = pa.array(matrix.ravel())
        for axis in reversed(range(len(shape))):
            offsets = (
                np.arange(
                    len(entry_lists) * math.prod(shape[:axis]) + 1, dtype=np.int32
                )
                * shape[axis]
            )
            nested = pa.ListArray.from_arrays(offsets, nested)
        return nested

    def densify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                columns = dict(
                    zip(batch.column_names, batch.slice(start, rows_per_batch).columns)
                )
                dense_columns = {
                    name: densify_column(columns[name], shape)
                    for name, shape in shapes.items()
                }
                yield pa.record_batch(columns | dense_columns)

    def to_dense_field(field: StructField) -> StructField:
        data_type = field.dataType.elementType["value"].dataType
        for _ in shapes[field.name]:
            data_type = ArrayType(data_type)
        return StructField(field.name, data_type)

    fields = [
        to_dense_field(field) if field.name in shapes else field for field in df.schema
    ]
    return df.mapInArrow(densify_batches, StructType(fields).toNullable())
