"""Compute exact ranks, running totals and percentiles without sorting an entire group in a single task.

Rows are range-partitioned into partitions of roughly equal size. Each partition is processed independently and then
offset by the totals of the preceding partitions. These totals take one row per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from wardline import execution
from wardline.execution import broadcast_if_small, checkpoint_to_scratch

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
_PARTITION_ID_SHIFT = 33

# Maximum rank error of the quantile sketch used to bound each percentile, as a fraction of the row count.
_RANK_ERROR = 0.001


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], into: str = "place"
) -> NumberedRows:
    """Assign consecutive zero-based row numbers sorted by ``order_by``, which must uniquely identify each row."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = checkpoint_to_scratch(
        partitioned.selectExpr("*", "monotonically_increasing_id() AS _mark")
    )
    partition_id_sql = f"CAST(shiftright(_mark, {_PARTITION_ID_SHIFT}) AS int)"
    sizes = dict(with_ids.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}] + _mark % {1 << _PARTITION_ID_SHIFT}"
    return NumberedRows(
        with_ids.withColumn(into, expr(row_number_sql)).drop("_mark"),
        sum(sizes.values()),
    )


def add_running_totals(
    df: DataFrame,
    order_by: Column | str,
    sum_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<column>_so_far`` and a group total ``<column>_total`` per ``by`` group.

    The input must have one row per group and ``order_by`` value, so aggregate ties first.
    """
    partitioned = df.repartitionByRange(*by, order_by)
    group_sql = f"struct({', '.join(by)})" if by else "0"
    checkpointed = checkpoint_to_scratch(
        partitioned.selectExpr(
            "*", f"{group_sql} AS _group", "spark_partition_id() AS _range"
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        checkpointed.groupBy("_group", "_range")
        .agg(*(expr(f"sum({name}) AS {name}") for name in sum_columns))
        .select(
            "_group",
            "_range",
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_columns
            ),
        )
    )
    partition_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        checkpointed.withColumns(
            {
                f"_{name}_in_range": F.sum(name).over(partition_window)
                for name in sum_columns
            }
        )
        .join(offsets, ["_group", "_range"])
        .selectExpr(
            *df.columns,
            *(
                f"coalesce(_{name}_before, 0) + _{name}_in_range AS {name}_so_far"
                for name in sum_columns
            ),
            *(f"{name}_total" for name in sum_columns),
        )
    )


def _coarsen_values(
    measurements: DataFrame, percents: Sequence[float]
) -> tuple[DataFrame, float]:
    """Reduce cardinality by rounding values outside all percentile intervals down to the nearest upper bound.

    The intervals come from a quantile sketch and are wide enough to include the values adjacent to the exact ranks.
    Sort order and values inside the intervals are preserved, so the percentiles are unchanged while few distinct
    values remain to be ranked. Also returns an upper bound on the remaining distinct values per code.
    """
    margin = 4 * _RANK_ERROR
    quantiles = sorted({0, *(percent / 100 for percent in percents)})
    quantile_bounds = [
        min(max(quantile + offset, 0.0), 1.0)
        for quantile in quantiles
        for offset in (-margin, margin)
    ]
    approx_bounds = measurements.groupBy("code").agg(
        percentile_approx("value", quantile_bounds, round(1 / _RANK_ERROR)).alias(
            "ends"
        ),
        expr("count(*) AS n"),
    )
    # Below this row count, the margin could be smaller than the step between consecutive ranks.
    min_rows = 2 / _RANK_ERROR
    intervals = broadcast_if_small(approx_bounds.filter(f"n >= {min_rows}"))
    (max_rows,) = intervals.selectExpr("coalesce(max(n), 0)").first()
    max_distinct = min_rows + max_rows * len(quantile_bounds) * (margin + _RANK_ERROR)
    upper_bounds = (
        f"IF(value >= ends[{i}], ends[{i + 1}], NULL)"
        for i in range(0, len(quantile_bounds), 2)
    )
    coarsened_sql = f"least(value, greatest(NULL, {', '.join(upper_bounds)})) AS value"
    return (
        measurements.join(intervals, "code", "left").selectExpr("code", coarsened_sql),
        max_distinct,
    )


def exact_percentiles(events: DataFrame, percents: Sequence[float]) -> DataFrame:
    """Compute an exact ``percentiles`` array over the non-null values of each ``code``, using linear interpolation.

    Spark's built-in ``percentile`` holds all of a code's distinct values in one task's memory. Here a code is ranked
    in a single task only if it is known to have few values near the percentiles; otherwise ranking is distributed
    across range partitions.
    """
    values, max_distinct = _coarsen_values(
        events.select("code", "value").filter("value IS NOT NULL"), percents
    )
    counts = values.groupBy("code", "value").agg(expr("count(*) AS n"))

    def percentile_sql(percent: float) -> str:
        position = f"({float(percent)!r}D * (n_total - 1) / 100)"
        lower, upper = (
            f"min(value) FILTER (WHERE n_so_far > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"

    if max_distinct <= execution.SMALL_ROWS:
        running_total_sql = "sum(n) OVER (PARTITION BY code ORDER BY value ROWS UNBOUNDED PRECEDING) AS n_so_far"
        ranked = counts.selectExpr(
            "*", running_total_sql, "sum(n) OVER (PARTITION BY code) AS n_total"
        )
    else:
        ranked = add_running_totals(counts, "value", ["n"], by=["code"])
    return ranked.groupBy("code").agg(
        expr(f"array({', '.join(map(percentile_sql, percents))}) AS percentiles")
    )
