"""Test that joins split the skewed partition without losing rows when one key has a third of them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, spark_partition_id, when, xxhash64

from tests.rows import count_by_value
from tillroll.operators.joins import HotKeySampler, skew_safe_join, lookup_join

# Lower the thresholds so that a few thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def rows(spark):
    key = when(col("id") % 3 == 0, "hot").otherwise(format_string("key %d", "id"))
    ids_df = spark.range(60_000, numPartitions=8)
    return ids_df.select(key.alias("key"), xxhash64("id").alias("v"))


def has_skew_join(df, capsys) -> bool:
    df.collect()
    df.explain()
    return "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_safe_join_splits_skewed_partition_between_aggregations(
    rows, configured, capsys, how
):
    summary_df = (
        rows.filter(col("v") % 2 == 0).groupBy("key").agg(F.max("v").alias("greatest"))
    )
    with configured(LARGE_TABLE_CONF):
        joined_dfs = skew_safe_join(rows, summary_df, "key", how), rows.join(
            summary_df, "key", how
        )
        skew_safe_df, baseline_df = (
            df.groupBy(*df.columns).count() for df in joined_dfs
        )
        assert has_skew_join(skew_safe_df, capsys)
        assert not has_skew_join(baseline_df, capsys)
        assert count_by_value(skew_safe_df) == count_by_value(baseline_df)


def largest_task_share(df) -> float:
    partition_sizes = count_by_value(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_salts_hot_keys_without_changing_result(spark, configured, how):
    remainder = col("id") % 3
    key = when(remainder == 0, "hot").when(
        remainder == 1, format_string("key %d", "id")
    )
    skewed_df = spark.range(60_000, numPartitions=32).select(key.alias("key"))
    lookup_df = skewed_df.filter(col("key").endswith("7")).union(
        spark.sql("VALUES ('hot'), ('hot'), (NULL)")
    )
    with configured({**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        salted_df = lookup_join(skewed_df, lookup_df, "key", how)
        baseline_df = skewed_df.join(lookup_df, "key", how)
        assert count_by_value(salted_df) == count_by_value(baseline_df)
        assert largest_task_share(baseline_df) > 0.3
        assert largest_task_share(salted_df) < 0.15


def test_chained_joins_reuse_one_sample_to_salt_single_partition_input(
    spark, configured
):
    def make_skewed_key(remainder):
        return when(col("id") % 3 == remainder, -1).otherwise(col("id"))

    skewed_df = spark.range(60_000, numPartitions=1).withColumns(
        {"a": make_skewed_key(0), "b": make_skewed_key(1)}
    )
    lookup_df = spark.range(-1, 60_000)
    with configured({**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        sampler = HotKeySampler(skewed_df, "a", "b")
        first_join_df = lookup_join(skewed_df, lookup_df.toDF("a"), "a", like=sampler)
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup()
        second_join_df = lookup_join(
            first_join_df, lookup_df.toDF("b"), "b", like=sampler
        )
        assert spark.sparkContext.statusTracker().getJobIdsForGroup() == job_ids
        assert (
            max(largest_task_share(first_join_df), largest_task_share(second_join_df))
            < 0.15
        )
        assert count_by_value(second_join_df) == count_by_value(skewed_df)


def test_lookup_join_broadcasts_small_table_without_salting(rows, capsys):
    lookup_join(rows, rows.limit(10).withColumnRenamed("v", "w"), "key").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SPARK_PARTITION_ID" not in plan
