"""Helpers for materializing intermediate results in storage shared by all executors."""

import pickle
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.storage import create_scratch_folder, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Once a step is materialized, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    # A single row can be several megabytes, so check the page size from the first row.
    "parquet.page.size.row.check.min": "1",
}


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint rows to Parquet and read them back. By default the files last for the session."""
    folder = folder or create_scratch_folder(rows.sparkSession, "table")
    return materialize_table(rows, f"{folder}/{uuid.uuid4().hex}")


def with_deterministic_order(rows: DataFrame) -> DataFrame:
    """Make row order stable across task retries.

    Shuffles do not guarantee row order, so a plan that contains one is checkpointed.
    """
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return store(rows) if re.search(r"\bExchange ", plan) else rows


def materialize_table(
    rows: DataFrame, path: str, compression_level: int = 1
) -> DataFrame:
    """Write rows to a new Parquet table at the given Zstandard level and read them back."""
    spark = rows.sparkSession
    with _apply_step_settings(spark):
        rows.write.options(**_writer_options(compression_level)).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Bucket rows by ``key`` so joins on it do not shuffle them. The files last for the session."""
    spark = rows.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(n_buckets, key)
        .write.bucketBy(n_buckets, key)
        .options(**_writer_options(1))
    )
    with _apply_step_settings(spark):
        writer.saveAsTable(
            name, "parquet", path=f"{create_scratch_folder(spark, 'table')}/{name}"
        )
    # Spark reads bucketing metadata only from the catalog, so the table is registered briefly.
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store`` function whose checkpoints are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield partial(store, folder=folder)


def task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return the task count needed to stay within ``max_per_task``, with at least one per core."""
    return max(-(-total_work // max_per_task), spark.sparkContext.defaultParallelism)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _writer_options(compression_level: int) -> dict[str, str]:
    return _WRITER_OPTIONS | {
        "parquet.compression.codec.zstd.level": str(compression_level)
    }


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
