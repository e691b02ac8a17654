"""File system helpers for any Hadoop-compatible store, and scratch space for jobs."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tasks import tasks_sized_for

SUCCESS_MARKER = "_SUCCESS"

# Writer option that controls whether Spark writes the success marker.
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Output is about a third smaller than with Spark's default codec, and as fast to read.
PARQUET_CODEC = "zstd"


class DataFile(NamedTuple):
    """A file's name, size in bytes, and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_data_files(spark: SparkSession, folder: str) -> list[DataFile]:
    """List the files that Spark would read from a folder, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        (status.getPath().getName(), status)
        for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        DataFile(name, status.getLen(), status.getModificationTime())
        for name, status in entries
        if not name.startswith(("_", ".")) and status.isFile()
    )


def escape_glob(name: str) -> str:
    """Escape glob characters so that Spark's readers treat a file name literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Fails if the target already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = _create_folder(spark, _get_scratch_root(spark), label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new folder, under the scratch root by default, and delete it on context exit."""
    folder = _create_folder(spark, parent or _get_scratch_root(spark), "_staging")
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


class TempFolderRegistry:
    """Tracks the folders that this run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, folder: str) -> None:
        """Register a folder that is about to be written, unless it already exists."""
        if not exists(self._spark, folder):
            self._made.add(folder)

    def release(self, folder: str) -> None:
        """Delete a folder if this run created it."""
        if folder in self._made:
            _delete_folder(self._spark, folder)
            self._made.remove(folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    The copy survives executor loss, truncates the lineage and gives the optimizer an accurate size.
    """
    spark = df.sparkSession
    table_path = f"{folder or create_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"
    with tasks_sized_for(df):
        df.write.parquet(table_path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(table_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
