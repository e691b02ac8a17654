"""File I/O helpers for tasks that use storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI so that tasks resolve the path the same way Spark does."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toUri().toString()


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so ``uri`` never holds partial task output."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, path)


def open_input_stream(uri: str, compression: str | None = None) -> pa.NativeFile:
    """Open a file as a binary input stream."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path, compression=compression)


def read_range(uri: str, offset: int, size: int) -> bytes:
    """Read ``size`` bytes starting at ``offset``, or fewer if the file ends first."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        return file.read_at(size, offset)


def read_buffer(uri: str) -> pa.Buffer:
    """Return a file's contents as a buffer, memory-mapped if the file system is locally mounted."""
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        return file.read_buffer()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
