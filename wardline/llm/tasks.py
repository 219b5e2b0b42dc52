"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.execution import scratch_path, stored
from wardline.llm import ragged
from wardline.llm.columns import passthrough_columns, named
from wardline.session import apply_job_settings
from wardline.sources import files

# Processing a text takes tens of times its size in memory, so batches are limited by bytes rather than row count.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
CHUNK_BYTES = 1 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_configured_sessions = weakref.WeakSet()
_configure_lock = threading.Lock()


def _add_sources(archive: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def configure_session(spark: SparkSession) -> None:
    """Apply defaults for any unset batch settings and ship this package to the executors."""
    apply_job_settings(spark)
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    with _configure_lock:
        if spark.sparkContext not in _configured_sessions:
            buffer = io.BytesIO()
            path = f"{scratch_path(spark)}/wardline-{uuid.uuid4().hex}.zip"
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                _add_sources(archive, resources.files("wardline"), "wardline")
            files.write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(files.get_qualified_uri(spark, path))
            _configured_sessions.add(spark.sparkContext)


def stored_in_place_of_shuffles(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` with ``stored`` and free its shuffle files without waiting for garbage collection.

    An explicit shuffle cleanup setting on the session takes precedence.
    """
    conf = frame.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return stored(frame)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stored(frame)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)


def _cast_to_schema(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]


def map_batches(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting each list of columns it yields to ``schema``."""
    configure_session(frame.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        for columns in func(batches):
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), schema=arrow_schema
            )

    return frame.mapInArrow(process_batches, schema)


def map_groups(
    frame: DataFrame, key: str, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` with one batch per ``key`` value. The caller must bound group sizes."""
    configure_session(frame.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        return pa.table(
            _cast_to_schema(func(pa.concat_batches(group.to_batches())), arrow_schema),
            schema=arrow_schema,
        )

    return frame.groupBy(key).applyInArrow(process_group, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``size`` bytes of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        for batch_slice in ragged.batch_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), size
        ):
            yield batch[batch_slice]


def add_text_columns(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    also: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from each batch of ``text`` and the extra input columns in ``also``."""
    configure_session(docs.sparkSession)
    added_schema = StructType.fromDDL(schema)
    input_columns = ["text", *also]
    arrow_schema = to_arrow_schema(added_schema)
    passthrough = passthrough_columns(docs, keep, added_schema.names)
    aliases = [f"passed_{i}" for i in range(len(passthrough))]
    input_df = docs.select(
        col("text").cast("string"), *also, *map(named, passthrough)
    ).toDF(*input_columns, *aliases)

    def process_batches(batches):
        for chunk in split_text_batches(batches, chunk_bytes):
            new_columns = _cast_to_schema(
                func(*chunk.select(input_columns).columns), arrow_schema
            )
            yield pa.record_batch(
                [*chunk.select(aliases).columns, *new_columns],
                names=[*aliases, *arrow_schema.names],
            )

    output_schema = StructType(
        [*(input_df.schema[alias] for alias in aliases), *added_schema]
    )
    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough, *added_schema.names
    )
