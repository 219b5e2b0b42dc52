"""Versioned output storage for a job's tables and reports."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import map_concurrently
from wardline.session import get_checkpoint_dir
from wardline.sources import files

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Standard CSV: escape quotes by doubling, preserve whitespace, and write timestamps with microsecond precision.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Hadoop's local file system writes a checksum sidecar for each file, which makes reads fail after a manual edit.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Stage(NamedTuple):
    """The output folder for a new, uncommitted version of a stage."""

    folder: str

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, f"{self.folder}/{table_name}")


class Workspace:
    """Named outputs under one folder; without a folder, a new one inside ``spark.checkpoint.dir``.

    Writing a name again replaces it for every reader: the rows go to the name's next numbered subfolder, and
    readers take the newest one that was finished. So a run that fails halfway leaves the last good output in place,
    a job can replace a table that it is reading, and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(
            folder or f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
        ).rstrip("/")

    def __truediv__(self, name: str) -> Workspace:
        return Workspace(self.spark, f"{self.folder}/{name}")

    def find(self, name: str) -> str | None:
        """Return the latest committed folder for an output or ``<stage>/<table>``, or None if there is none."""
        stage_path, _, table_name = f"{self.folder}/{name}".rpartition("/")
        if latest_path := self._newest(stage_path):
            return (
                f"{latest_path}/{table_name}"
                if files.exists(self.spark, f"{latest_path}/{table_name}")
                else None
            )
        return self._newest(f"{stage_path}/{table_name}")

    def location(self, name: str) -> str:
        """Like ``find``, but raise ``FileNotFoundError`` if the output is missing."""
        folder = self.find(name)
        if folder is None:
            raise FileNotFoundError(
                f"{self.folder} has no finished output named {name!r}"
            )
        return folder

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return the reloaded DataFrame, so downstream steps don't recompute it."""
        return _write_and_reload(df, self.next_folder(name))

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Call ``write`` for several tables concurrently."""
        return map_concurrently(
            self.spark, tables, lambda name: self.write(name, tables[name])
        )

    @contextmanager
    def new_stage(self, name: str) -> Iterator[Stage]:
        """Yield a new stage version that replaces all of the stage's outputs if the block exits without error."""
        stage = Stage(self.next_folder(name))
        yield stage
        files.write_bytes(self.spark, f"{stage.folder}/{_SUCCESS_MARKER}", b"")

    def write_stage(
        self, name: str, tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write tables concurrently as ``<name>/<table>`` within a single ``new_stage``."""
        with self.new_stage(name) as stage:
            return map_concurrently(
                self.spark,
                tables,
                lambda table_name: stage.write(table_name, tables[table_name]),
            )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def write_csv(self, name: str, df: DataFrame, compression: str = "none") -> None:
        """Write a manually editable CSV report or list or, with ``gzip``, a table export for other tools."""
        writer = df.write.options(
            **CSV_WRITE_OPTIONS, **SUCCESS_MARKER_OPTIONS, **_NO_CHECKSUM_OPTIONS
        )
        writer.csv(self.next_folder(name), compression=compression)

    def write_bytes(
        self, name: str, content: bytes, file_name: str = "content"
    ) -> None:
        """Write one small file, such as settings or model weights."""
        folder = self.next_folder(name)
        files.write_bytes(self.spark, f"{folder}/{file_name}", content)
        files.write_bytes(self.spark, f"{folder}/{_SUCCESS_MARKER}", b"")

    def read_bytes(self, name: str, file_name: str = "content") -> bytes:
        return files.read_bytes(self.spark, f"{self.location(name)}/{file_name}")

    def next_folder(self, name: str) -> str:
        """Return the folder for an output's next version. Write with ``SUCCESS_MARKER_OPTIONS`` to commit it."""
        folder = f"{self.folder}/{name}/v{max(self._versions(f'{self.folder}/{name}'), default=0) + 1}"
        logger.info("writing %s", folder)
        return folder

    def _versions(self, path: str) -> list[int]:
        return sorted(
            int(entry[1:])
            for entry in files.list_directory(self.spark, path)
            if re.fullmatch(r"v\d+", entry)
        )

    def _newest(self, path: str) -> str | None:
        candidates = (
            f"{path}/v{version}" for version in reversed(self._versions(path))
        )
        return next(
            (
                folder
                for folder in candidates
                if files.exists(self.spark, f"{folder}/{_SUCCESS_MARKER}")
            ),
            None,
        )
