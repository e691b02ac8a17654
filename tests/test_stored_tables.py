"""Tests for incrementally merged tables and the database table."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, pmod, raise_error, xxhash64

from tests.rows import DUMP_SCHEMA, PRODUCTS, count_by_value, march, make_sale, table
from tillroll.operators.enrichment import build_sales_report
from tillroll.plans import merges, summaries
from tillroll.reports.estimates import estimate_distinct_counts
from tillroll.sources.snapshots import SnapshotTable
from tillroll.sources.tables import TableCatalog


def test_incremental_sales_merge_matches_full_load(spark, odd_tables, tmp_path):
    sales_df = TableCatalog(spark, odd_tables).sales
    full_load_df = merges.merge_sales(sales_df, f"{tmp_path}/once", "all")
    batch_col = pmod(xxhash64("sale_date", "product_id"), lit(2))
    for batch_id in (1, 0, 1):
        incremental_df = merges.merge_sales(
            sales_df.filter(batch_col == batch_id),
            f"{tmp_path}/parts",
            f"part-{batch_id}",
        )
    assert count_by_value(incremental_df) == count_by_value(full_load_df)
    null_id_df = sales_df.filter("sale_id IS NULL").dropna(
        subset=["quantity_sold", "vendor_id"]
    )
    assert count_by_value(
        spark.read.parquet(f"{tmp_path}/parts/set_aside/*")
    ) == count_by_value(null_id_df)


def test_small_load_rewrites_only_affected_bucket(spark, tmp_path):
    rows = [(*make_sale(f"S{index}"), march(1)) for index in range(200)]
    merges.merge_sales(table(spark, DUMP_SCHEMA, rows), str(tmp_path), "all", buckets=8)
    for version, index in enumerate((3, 4, 3), 1):
        rows[index] = (*make_sale(f"S{index}", quantity=1 + version), march(2))
        batch_df = table(spark, DUMP_SCHEMA, [rows[index]])
        merged_df = merges.merge_sales(
            batch_df, str(tmp_path), f"small-{version}", buckets=8
        )
        assert count_by_value(merged_df.drop("first_arrival")) == count_by_value(rows)
        assert len(list(tmp_path.glob(f"current/version-*{version}/*.parquet"))) == 1
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/current", keep=1)
    assert snapshot_table.read().count() == 200 and snapshot_table.expired() == [
        snapshot_table.path(1)
    ]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    batch_df = table(spark, DUMP_SCHEMA, [(*make_sale("a"), march(1))])
    counts_before = count_by_value(merges.merge_sales(batch_df, str(tmp_path), "first"))
    failing_df = batch_df.repartition(2).withColumn(
        "sale_amount", raise_error("made to fail").cast("double")
    )
    with pytest.raises(Exception, match="made to fail"):
        merges.merge_sales(failing_df, str(tmp_path), "second")
    assert (
        count_by_value(merges.merge_sales(batch_df.limit(0), str(tmp_path), "third"))
        == counts_before
    )


def test_product_upsert_ignores_stale_updates_and_is_idempotent(spark, tmp_path):
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 2, 1)
    products = [
        ("tie", "A", 9, "USD", new_ts),
        ("kept", "B", 1, "USD", new_ts),
        (None, "C", 1, "USD", new_ts),
    ]
    updates = [
        ("tie", None, 2, "USD", new_ts),
        ("kept", "B", 5, "USD", old_ts),
        ("new", "D", 3, "USD", None),
    ]
    products_df = table(spark, PRODUCTS, products)
    updates_df = table(spark, PRODUCTS, updates)
    merged_df = merges.merge_products(products_df, updates_df, str(tmp_path), "monday")
    assert count_by_value(merged_df) == count_by_value(
        [(*updates[0], "updated"), (*products[1], "kept"), (*updates[2], "inserted")]
    )
    rerun_df = merges.merge_products(products_df, updates_df, str(tmp_path), "monday")
    assert count_by_value(rerun_df.drop("change_type")) == count_by_value(
        merged_df.drop("change_type")
    )
    assert count_by_value(
        spark.read.parquet(f"{tmp_path}/set_aside/*")
    ) == count_by_value([products[2]])


def test_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        merges.merge_sales(table(spark, DUMP_SCHEMA, []), str(tmp_path), "../current")


def test_revenue_merge_is_idempotent(spark, small_tables, tmp_path):
    report_df = build_sales_report(*TableCatalog(spark, small_tables).sales_and_lists)
    merges.merge_revenue(report_df, f"{tmp_path}/once", "all")
    for parity in (0, 1, 0):
        batch_df = report_df.filter(pmod("quantity_sold", lit(2)) == parity)
        merges.merge_revenue(batch_df, f"{tmp_path}/parts", f"parity-{parity}")
    totals = (
        merges.restated_revenue(spark, f"{tmp_path}/{name}")
        for name in ("once", "parts")
    )
    assert count_by_value(next(totals)) == count_by_value(next(totals))


def test_incremental_sketch_estimates_match_full_load(spark, odd_tables, tmp_path):
    sales_df = TableCatalog(spark, odd_tables).sales
    full_load_df = summaries.update_daily_sketches(sales_df, f"{tmp_path}/once")
    for date_filter in (
        col("arrival_date") <= march(2),
        col("arrival_date") >= march(1),
    ):
        incremental_df = summaries.update_daily_sketches(
            sales_df.filter(date_filter), f"{tmp_path}/parts"
        )
    assert count_by_value(estimate_distinct_counts(incremental_df)) == count_by_value(
        estimate_distinct_counts(full_load_df)
    )
