"""Read and write files from tasks in a directory shared by all executors. Paths are full URIs."""

from __future__ import annotations

import hashlib
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def memory_map(uri: str) -> pa.Buffer:
    """Memory-map a file, so that it is paged in on demand and shared by all workers on a machine.

    Local or mounted files are mapped in place. Remote files are first copied to the ``SparkFiles`` root directory,
    once per executor.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = os.path.abspath(
            os.path.join(
                SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
            )
        )
        if not os.path.exists(path):
            with read(uri) as source, create(path) as destination:
                shutil.copyfileobj(source, destination)
    with pa.memory_map(path) as mapped_file:
        return mapped_file.read_buffer()
