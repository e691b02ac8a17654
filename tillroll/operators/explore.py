"""Data exploration helpers: previews, row counts and SQL over temporary views."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, inline, lit
from pyspark.sql.types import StructType


def named_column(name: str) -> Column:
    """Return the column with this exact name, escaping any spaces, dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows. Unlike ``createDataFrame``, needs no Python worker."""
    column_names = StructType.fromDDL(ddl).names
    rows_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(rows_json), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def preview(df: DataFrame, size: int = 20) -> DataFrame:
    """Return up to ``size`` arbitrary rows without a full table scan."""
    return df.limit(size)


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a DataFrame with the single column ``total_rows``."""
    return df.agg(count("*").alias("total_rows"))


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` per distinct value of a column. Nulls form their own group."""
    return df.groupBy(named_column(column)).agg(count("*").alias("row_count"))


def limit_partitions(df: DataFrame, max_partitions: int = 4) -> DataFrame:
    """Coalesce to at most ``max_partitions`` partitions, without a shuffle.

    This also caps upstream parallelism at that many tasks, so it suits small results and plain
    copies, such as those in ``plans.compaction``.
    """
    return df.coalesce(max_partitions)


def run_statements(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statements: Iterable[tuple[str, str]],
) -> DataFrame:
    """Register the tables as views, run ``(name, SQL)`` pairs in order and return the last result.

    Each result is registered as a temporary view, available to later statements and for the rest
    of the session. Views are lazy, so the whole chain is optimized as a single plan.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    result = None
    for name, statement in statements:
        result = spark.sql(statement)
        result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("no statement to run")
    return result
