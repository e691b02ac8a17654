"""Forward and backward fill over a key's history, and an as-of join built on it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import split_into_range_blocks
from tillroll.sources.storage import materialize

# Maximum number of records per key that are collected into an array and joined to each fact.
_SHORT_HISTORY_THRESHOLD = 32


def with_nearest_non_null(
    df: DataFrame,
    key: str,
    time_col: str,
    value: Column,
    output_col: str,
    *,
    ahead: bool = False
) -> DataFrame:
    """Add each row's previous non-null value within its key, or the next one if ``ahead`` is set.

    ``key`` and ``time_col`` must be non-null and unique together. Long histories are split into
    range blocks: each row searches its own block first, then falls back to one boundary value per
    key and block.
    """
    sort_order = desc if ahead else asc
    blocks = split_into_range_blocks(df, [key, time_col]).withColumn("_value", value)

    def nearest_non_null(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        return last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    boundary_agg = min_by if ahead else max_by
    non_null_time = when(col("_value").isNotNull(), col(time_col))
    cross_block_values = (
        blocks.groupBy(key, "_block")
        .agg(boundary_agg("_value", non_null_time).alias("_value"))
        .select(key, "_block", nearest_non_null("_block", key).alias("_far"))
    )
    return (
        blocks.withColumn("_near", nearest_non_null(time_col, key, "_block"))
        .join(cross_block_values, [key, "_block"])
        .select(*df.columns, coalesce("_near", "_far").alias(output_col))
    )


def as_of_join(
    facts: DataFrame,
    records: DataFrame,
    key: str,
    time_col: str,
    effective_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each fact the value in effect at its ``time_col``, along with the effective time.

    Each fact matches the latest record for its key that is effective at or before ``time_col``;
    ties go to the greatest value. Records with a null key, effective time or value are ignored.
    Every fact is returned exactly once, with nulls if no record matches.

    Most keys have few records, which are joined to their facts as one small array. Keys with a long
    history use a forward fill instead, so the cost does not grow as facts times records.
    """
    history = records.select(key, effective_col, value_col).dropna()
    key_counts = history.groupBy(key).count()
    long_keys = materialize(
        key_counts.filter(col("count") > _SHORT_HISTORY_THRESHOLD).select(key)
    )

    history_arrays = (
        lookup_join(history, long_keys, key, "anti")
        .groupBy(key)
        .agg(collect_list(struct(effective_col, value_col)).alias("_records"))
        .unionByName(
            long_keys.withColumn("_is_long", lit(True)), allowMissingColumns=True
        )
    )
    latest = array_max(
        F.filter("_records", lambda record: record[effective_col] <= col(time_col))
    )
    joined = (
        lookup_join(facts, history_arrays, key, "left")
        .filter(col("_is_long").isNull())
        .select(*facts.columns, latest.alias("_record"))
    )
    if not long_keys.isEmpty():
        long_facts = lookup_join(facts, long_keys, key, "semi")
        long_history = lookup_join(history, long_keys, key, "semi")
        joined = joined.unionByName(
            _join_by_forward_fill(long_facts, long_history, time_col)
        )
    return joined.select(*facts.columns, "_record.*")


def _join_by_forward_fill(
    facts: DataFrame, history: DataFrame, time_col: str
) -> DataFrame:
    """Union the facts' distinct timestamps with the history, forward-fill it, and join back."""
    key, effective_col, value_col = history.columns
    timeline = (
        facts.select(key, time_col)
        .dropna()
        .unionByName(
            history.withColumnRenamed(effective_col, time_col), allowMissingColumns=True
        )
        .groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    record = when(
        col(value_col).isNotNull(),
        struct(col(time_col).alias(effective_col), value_col),
    )
    filled = with_nearest_non_null(timeline, key, time_col, record, "_before").select(
        key, time_col, coalesce(record, "_before").alias("_record")
    )
    return lookup_join(facts, materialize(filled), [key, time_col], "left")
