"""Helpers for checkpointing, size-aware broadcasting and running independent Spark jobs concurrently."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial
from typing import Any, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.session import get_checkpoint_dir
from wardline.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Broadcast thresholds for per-code tables.
SMALL_ROWS = 200_000
SMALL_BYTES = 32 * 1024 * 1024

MAX_CONCURRENT_JOBS = 10

_MAX_SAMPLED_FILES = 64

_scratch_folder = lru_cache(files.scratch_folder)


def checkpoint_to_scratch(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss and is cheap to reuse."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_scratch_folder(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet with the given writer ``options`` and read it back.

    Unlike ``checkpoint_to_scratch``, this enables column pruning and gives the planner accurate size statistics,
    so it broadcasts a small cohort and uses a shuffle join with skew handling for a large one.
    """
    spark = frame.sparkSession
    path = scratch_path(spark)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def estimate_input_bytes(frame: DataFrame) -> int:
    """Return the total input file size from metadata, extrapolating from a sample when there are many files."""
    paths = sorted(frame.inputFiles())
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    return (
        sum(
            files.summary(frame.sparkSession, unquote(path))[1]
            for path in sampled_paths
        )
        * len(paths)
        // max(len(sampled_paths), 1)
    )


def collect_if_small(frame: DataFrame) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds ``SMALL_ROWS`` or ``SMALL_BYTES``."""
    rows = frame.limit(SMALL_ROWS + 1).toArrow()
    return rows if rows.num_rows <= SMALL_ROWS and rows.nbytes <= SMALL_BYTES else None


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Broadcast per-code statistics for a join with events if small enough, else materialize them for a shuffle join."""
    rows = collect_if_small(frame)
    return (
        stored(frame)
        if rows is None
        else broadcast(literal_frame(frame.sparkSession, rows, frame.schema))
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence] | pa.Table, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame that embeds driver-side rows in the plan, so reading it takes one task and no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(struct_type.names, row)) for row in rows],
            to_arrow_schema(struct_type),
        )
    return spark.createDataFrame(rows, struct_type).coalesce(1)


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so that executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to each item using ``run_concurrently`` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
