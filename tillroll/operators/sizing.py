"""DataFrame size estimates, and repartitioning ahead of row fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

# Target data size per task.
_TASK_BYTES = 128 * 2**20

# Rows repeated at most this many times are exploded without a shuffle.
_MIN_CHUNK_SIZE = 10_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's source relations, excluding those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < default_size)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def repartition_for_fanout(
    df: DataFrame, fanout: int = 1, at_least: int = 1
) -> DataFrame:
    """Repartition round-robin before each row expands into up to ``fanout`` rows.

    Uses one partition per core. Since each task writes its own files, more are used (up to the
    shuffle partition count) only if the estimated size requires it. There are never fewer than
    ``at_least`` partitions.
    """
    spark = df.sparkSession
    partitions_by_size = min(
        estimated_bytes(df) * fanout // _TASK_BYTES, get_shuffle_partitions(spark)
    )
    return df.repartition(
        max(partitions_by_size, spark.sparkContext.defaultParallelism, at_least)
    )


def repeat_rows(df: DataFrame, repeat_count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``repeat_count`` times, which must be positive, adding a 1-based index.

    Large repeat counts are split into chunks and distributed across tasks. The chunk size grows
    with the square root of the count, which keeps both the chunk list and each chunk short.
    """
    chunk_size = greatest(ceil(sqrt(repeat_count)), lit(_MIN_CHUNK_SIZE))
    one = lit(1).cast("long")
    single_chunk = df.filter(repeat_count <= _MIN_CHUNK_SIZE).withColumn("_first", one)
    multi_chunk = df.filter(repeat_count > _MIN_CHUNK_SIZE).withColumn(
        "_first", explode(sequence(one, repeat_count, chunk_size))
    )
    chunk_end = least(repeat_count, col("_first") + chunk_size - 1)
    return single_chunk.unionByName(repartition_for_fanout(multi_chunk)).select(
        *df.columns, explode(sequence("_first", chunk_end)).alias(index_col)
    )
