"""Spark configuration overrides that bound the task size of a write, regardless of input size.

Spark sizes a task by its compressed input. The default 128 MB holds about ten million sales, which
expand to over a gigabyte when sorted or grouped and then spill to disk. After a shuffle the number
of partitions is fixed, so each task grows with the input.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sizing import get_shuffle_partitions, source_bytes

# Maximum compressed bytes per task, from file scans or coalesced shuffle partitions.
TASK_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Scaled down with the split size, so that the usual number of small files is packed into a task.
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# More partitions would create too many shuffle blocks. A session may still configure more.
_MAX_PARTITIONS = 20_000

# A task that writes to more output partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 128

_lock = threading.RLock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_before: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input of each task at ``TASK_BYTES``. Lower limits are preserved."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with ExitStack() as stack:
        for key, divisor in (
            (_MAX_PARTITION_BYTES_KEY, 1),
            (_ADVISORY_PARTITION_SIZE_KEY, 1),
            (_OPEN_COST_KEY, 32),
        ):
            limit = min(parse_bytes(spark.conf.get(key)), TASK_BYTES // divisor)
            stack.enter_context(_override_conf(spark, key, limit))
        yield


def estimate_partition_count(rows: DataFrame) -> int:
    """Return two partitions per ``TASK_BYTES`` of source data, capped at ``_MAX_PARTITIONS``."""
    return min(2 * source_bytes(rows) // TASK_BYTES, _MAX_PARTITIONS)


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Apply ``small_tasks`` and also bound the size of post-shuffle tasks.

    Shuffles start with ``estimate_partition_count(rows)`` partitions, unless more are already
    configured. AQE coalesces the small ones. Overlapping contexts share the highest count.
    """
    spark = rows.sparkSession
    target_partitions = estimate_partition_count(rows)
    with small_tasks(spark), ExitStack() as stack:
        with _lock:
            current_partitions = get_shuffle_partitions(spark)
            if (
                target_partitions > current_partitions
                or _conf_ref_counts[spark, _INITIAL_PARTITION_NUM_KEY]
            ):
                stack.enter_context(
                    _override_conf(
                        spark,
                        _INITIAL_PARTITION_NUM_KEY,
                        max(target_partitions, current_partitions),
                    )
                )
        yield


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tasks keep a file open per output partition instead of sorting by partition.

    This suits text formats, whose writers use very little memory.
    """
    return _override_conf(
        spark,
        _MAX_CONCURRENT_WRITERS_KEY,
        int(spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)) or _MAX_OPEN_FILES,
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Override a session setting and restore it when the last overlapping context exits."""
    override_key = (spark, key)
    with _lock:
        if not _conf_ref_counts[override_key]:
            _before[override_key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
        _conf_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _lock:
            _conf_ref_counts[override_key] -= 1
            if not _conf_ref_counts[override_key]:
                del _conf_ref_counts[override_key]
                if (original_value := _before.pop(override_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
