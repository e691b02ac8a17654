"""Tests for the disk usage and per-task memory footprint of jobs. All data is synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_distinct, date_add, lit, xxhash64

from tests.folders import write_lines, write_sample_files
from tests.rows import (
    DUMP_SCHEMA,
    HOLD_SCHEMA,
    PRODUCTS,
    RATES,
    DEFAULT_SALE_DATE,
    count_by_value,
    march,
    make_sale,
    table,
)
from tillroll.models.anomalies import score_sales
from tillroll.operators.joins import skew_safe_join, lookup_join
from tillroll.plans import compaction
from tillroll.queries import revenue
from tillroll.reports import feed, holds, vendors
from tillroll.settings import Settings
from tillroll.sources import formats, tasks
from tillroll.sources.archive import MonthlyArchive
from tillroll.sources.layout import Inputs, OutputDatasets
from tillroll.sources.storage import materialize


def get_file_extensions(zone, *days) -> set[str]:
    return {
        path.suffix for day in days for path in Path(zone.folder(day)).glob("part-*")
    }


def read_distinct_lines(zone, day) -> list[bytes]:
    files = (
        (path.suffix, path.read_bytes())
        for path in Path(zone.folder(day)).glob("part-*")
    )
    contents = (
        gzip.decompress(data) if suffix == ".gz" else data for suffix, data in files
    )
    return sorted({line for content in contents for line in content.splitlines()})


@pytest.fixture
def shop(spark, tmp_path, monkeypatch):
    """Return job arguments for the sample dataset, with every write treated as large."""
    monkeypatch.setattr(formats, "_PLAIN_BYTES", 0)
    write_sample_files(f"{tmp_path}/in")
    return spark, f"{tmp_path}/in", f"{tmp_path}/out"


@pytest.mark.parametrize(("compression", "kind"), [("auto", ".gz"), ("none", ".csv")])
def test_large_zone_is_compressed_unless_compression_is_disabled(
    spark, tmp_path, compression, kind
):
    sales_df = table(spark, DUMP_SCHEMA, [(*make_sale("a|b\n"), march(1))]).drop(
        "sale_amount"
    )
    large_df = (
        spark.range(200_000)
        .crossJoin(sales_df)
        .withColumn("sale_amount", col("id") / 4)
    )
    zone = OutputDatasets(
        spark, str(tmp_path), Settings(text_compression=compression)
    ).valid
    zone.write(large_df, [march(1)])
    assert get_file_extensions(zone, march(1)) == {kind}
    counts_df = (
        zone.read([march(1)]).groupBy("sale_id").agg(count_distinct("sale_amount"))
    )
    assert count_by_value(counts_df) == count_by_value([("a|b\n", 200_000)])


def test_materialize_uses_zstd_compression(spark, tmp_path):
    materialized_df = materialize(spark.range(5), str(tmp_path))
    assert all(path.endswith(".zstd.parquet") for path in materialized_df.inputFiles())
    assert count_by_value(materialized_df) == count_by_value(
        (number,) for number in range(5)
    )


SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def split_sizes(spark, monkeypatch):
    """Record the split size in effect at each Parquet write."""
    sizes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(*args, **kwargs):
        sizes.append(spark.conf.get(SPLIT_SIZE_KEY))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return sizes


def test_materialize_reads_input_in_small_splits(
    spark, tmp_path, monkeypatch, configured
):
    spark.range(0, 8000, 1, 8).select(xxhash64("id").alias("id")).write.parquet(
        f"{tmp_path}/in"
    )
    monkeypatch.setattr(tasks, "TASK_BYTES", 10_000)
    with configured({"spark.sql.files.minPartitionNum": "1"}):
        materialized_df = materialize(
            spark.read.parquet(f"{tmp_path}/in"), str(tmp_path)
        )
    assert len(materialized_df.inputFiles()) == 8
    assert materialized_df.count() == 8000


def test_small_tasks_restores_config_on_last_exit_and_keeps_lower_limits(
    spark, configured
):
    original_split_size = spark.conf.get(SPLIT_SIZE_KEY)
    first_context = tasks.small_tasks(spark)
    second_context = tasks.small_tasks(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SPLIT_SIZE_KEY) == str(tasks.TASK_BYTES)
    assert spark.conf.get(SPLIT_SIZE_KEY) == original_split_size
    with configured({SPLIT_SIZE_KEY: "1k"}):
        with pytest.raises(KeyError), tasks.small_tasks(spark):
            assert spark.conf.get(SPLIT_SIZE_KEY) == "1024"
            raise KeyError
        assert spark.conf.get(SPLIT_SIZE_KEY) == "1k"


@pytest.fixture
def few_sales(spark):
    rows = [
        make_sale("a"),
        make_sale("a"),
        make_sale("b", quantity=None),
        make_sale("b", vendor=None),
    ]
    return table(spark, DUMP_SCHEMA, [(*row, march(4)) for row in rows])


def test_column_profile_uses_small_splits(few_sales, split_sizes):
    profile_df = feed.column_profile(few_sales).filter("column_name = 'sale_id'")
    assert split_sizes == [str(tasks.TASK_BYTES)]
    assert count_by_value(
        profile_df, "row_count", "distinct_count", "top_count"
    ) == count_by_value([(4, 2, 2)])


def spy_on_write_sorts(spark, monkeypatch) -> list[bool]:
    """Record, for each subsequent write, whether Spark would sort rows by output partition."""
    sort_flags = []
    original_save = DataFrameWriter.save

    def save_spy(*args, **kwargs):
        sort_flags.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )
        original_save(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return sort_flags


def test_partitioned_write_preserves_line_order_without_sorting(
    spark, tmp_path, monkeypatch
):
    zone = Inputs(spark, str(tmp_path)).raw_landing
    sort_flags = spy_on_write_sorts(spark, monkeypatch)
    arrival_date = date_add(lit(march(1)), (col("id") % 2).cast("int")).alias(
        "arrival_date"
    )
    lines_df = spark.range(0, 100, 1, 1).select(
        col("id").cast("string").alias("line"), arrival_date
    )
    zone.write(lines_df, [march(1), march(2)])
    [output_file] = Path(zone.folder(march(2))).glob("part-*")
    assert output_file.read_text().split() == [
        str(number) for number in range(1, 100, 2)
    ]
    assert sort_flags == [False]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_incremental_revenue_merge_joins_only_current_batch(
    spark, odd_tables, monkeypatch
):
    batch_row_counts = []
    original_report = revenue.detailed_report

    def report_spy(sales_df, *lookup_dfs):
        batch_row_counts.append(sales_df.count())
        return original_report(sales_df, *lookup_dfs)

    monkeypatch.setattr(revenue, "detailed_report", report_spy)
    revenue.incremental_revenue_merge(spark, odd_tables)
    assert len(batch_row_counts) == 2
    assert (
        sum(batch_row_counts)
        == spark.read.parquet(f"{odd_tables}/sales_landing.parquet").count()
    )


def test_skew_safe_join_does_not_match_on_hash_collisions(spark):
    keys_df = spark.range(200_000)
    joined_df = skew_safe_join(keys_df, keys_df.withColumn("again", col("id")), "id")
    assert count_by_value(
        joined_df.groupBy(col("id") == col("again")).count()
    ) == count_by_value([(True, 200_000)])


def test_lookup_join_on_unique_keys_avoids_sort(spark, configured):
    fact_df = spark.range(1000).select((col("id") % 20).alias("key"))
    lookup_df = spark.range(10).select(
        col("id").alias("key"), (col("id") + 1).alias("member")
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(fact_df, lookup_df, "key", "left", unique=True)
        assert "Sort" not in joined_df._jdf.queryExecution().executedPlan().toString()
        assert count_by_value(joined_df) == count_by_value(
            lookup_join(fact_df, lookup_df, "key", "left")
        )


def test_archive_write_uses_small_splits(spark, tmp_path, few_sales, split_sizes):
    archive = MonthlyArchive(
        spark, str(tmp_path), few_sales.drop("arrival_date").schema
    )
    archive.add(few_sales, [march(4)])
    assert split_sizes == [str(tasks.TASK_BYTES)]
    assert count_by_value(archive.read(), *few_sales.columns) == count_by_value(
        few_sales
    )


def test_landing_write_avoids_sort(spark, tmp_path, few_sales, monkeypatch):
    zone = Inputs(spark, str(tmp_path)).landing
    sort_flags = spy_on_write_sorts(spark, monkeypatch)
    zone.write(few_sales, [march(4)])
    assert sort_flags == [False]
    assert count_by_value(zone.read_back(march(5)), "days_back") == count_by_value(
        [(1,)] * 4
    )


def test_cohort_retention_uses_small_splits(spark, few_sales, split_sizes):
    cohorts_df = vendors.cohort_retention(
        few_sales, table(spark, "vendor_id string", [("V1",)])
    )
    assert split_sizes == [str(tasks.TASK_BYTES)]
    assert count_by_value(
        cohorts_df, "cohort_week", "active_vendors"
    ) == count_by_value([(march(4), 1)])


def test_compaction_preserves_partition_compression(spark, tmp_path, few_sales):
    source = f"{tmp_path}/many"
    target = f"{tmp_path}/few"
    landing = Inputs(spark, source, Settings(text_compression="gzip")).landing
    landing.write(few_sales.repartition(4), [march(4)])
    write_lines(
        source,
        "Sales_Landing/SalesDump_05032024/dump.dat",
        ["c|P1|1|V1|2024-02-01||USD"],
    )
    compacted_df = compaction.compact_landing(spark, source, target, max_files=2).drop(
        "file_name"
    )
    assert count_by_value(compacted_df) == count_by_value(few_sales) + count_by_value(
        [(*make_sale("c"), march(5))]
    )
    compacted_zone = Inputs(spark, target).landing
    assert get_file_extensions(compacted_zone, march(4)) == {".gz"}
    assert get_file_extensions(compacted_zone, march(5)) == {".txt"}


def test_audit_sample_uses_small_splits(few_sales, split_sizes):
    sample_df = feed.audit_sample(few_sales)
    assert set(split_sizes) == {str(tasks.TASK_BYTES)}
    assert count_by_value(sample_df, "status", "stratum_rows") == count_by_value(
        [("valid", 2), ("held", 2)]
    )


def test_anomaly_scoring_adds_vendor_product_features_in_one_join(spark, stored_steps):
    rows = [
        make_sale("a"),
        make_sale("b"),
        make_sale("c", product=None),
        make_sale("d", vendor="V9", product=None),
    ]
    scored_df = score_sales(
        table(spark, DUMP_SCHEMA, [(*row, march(4)) for row in rows]),
        table(spark, PRODUCTS, [("P1", "Tray", 3, "USD", DEFAULT_SALE_DATE)]),
        table(spark, "vendor_id string", [("V1",)]),
        table(spark, RATES, [("Dollar", "USD", 1.0, DEFAULT_SALE_DATE)]),
    )
    binned_df = stored_steps[-1]
    assert (
        binned_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
    )
    assert count_by_value(binned_df, "sale_id", "vendor", "product") == count_by_value(
        [("a", 0, 0), ("b", 0, 0), ("c", 0, -100), ("d", -100, -100)]
    )
    assert count_by_value(scored_df, "list_usd") == count_by_value(
        [(3.0,), (3.0,), (None,), (None,)]
    )


def test_repairable_holds_report_uses_small_splits(spark, few_sales, split_sizes):
    repairable_df = holds.repairable(table(spark, HOLD_SCHEMA, []), few_sales)
    assert split_sizes == [str(tasks.TASK_BYTES)]
    assert count_by_value(repairable_df) == count_by_value([("b", 1, "V1", 2, False)])
