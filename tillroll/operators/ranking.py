"""Exact quantiles, top-N rows and running totals that never sort a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillroll.sources.storage import materialize


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
    among: Column | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per group.

    Rows are pre-aggregated into counts per value, so each window has one row per distinct value.
    Nulls and values that fail the ``among`` condition are excluded from the percentiles.
    ``extra_aggs`` are evaluated over the counts, whose columns are the keys, the value and ``rows``.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    is_included = col(value_col).isNotNull() if among is None else among
    included_count = F.sum(when(is_included, col("rows")))
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative = counts.withColumns(
        {
            "_up_to": included_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_total": included_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def quantile(percent: int) -> Column:
        meets_threshold = is_included & (col("_up_to") * 100 >= col("_total") * percent)
        return F.min(when(meets_threshold, col(value_col)))

    quantile_aggs = [
        quantile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*quantile_aggs, *extra_aggs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_cols`` of each key's maximum row, comparing those columns in order.

    Nulls sort lowest and strings compare by code point. Partial aggregation reduces hot keys
    before the shuffle. ``extra_aggs`` are additional aggregates over each key's rows.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_winner"), *extra_aggs
    )
    extra_cols = max_rows.columns[len(keys) + 1 :]
    return max_rows.select(*keys, "_winner.*", *extra_cols)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, with a 1-based ``rank_no``.

    Spark keeps only ``size`` rows per group and task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= size)


def split_into_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into blocks of roughly equal size, with the partition id in ``_block``.

    The result is materialized because the range boundaries come from a sample and must not change
    between reads.
    """
    partitioned = df.repartitionByRange(*order)
    return materialize(partitioned.withColumn("_block", spark_partition_id()))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running sums per group of non-null keys, or over all rows if ``keys`` is empty.

    Each range block is summed independently and offset by the totals of the preceding blocks, so
    only block totals are combined in a single task. A running sum of 1 gives a row number. Each
    sum's group total is also added, as ``<name>_total``.
    """
    blocks = split_into_range_blocks(df, [*keys, *order])
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .select(
            *keys,
            "_block",
            *(F.sum(name).over(preceding_window).alias(f"_{name}") for name in totals),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in totals),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    partial_sums = blocks.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in totals.items()}
    )
    return partial_sums.join(offsets, [*keys, "_block"]).select(
        *df.columns,
        *((col(name) + coalesce(f"_{name}", lit(0))).alias(name) for name in totals),
        *(f"{name}_total" for name in totals),
    )
