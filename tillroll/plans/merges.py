"""Incremental merges of loads into snapshot tables.

Each merge writes a new table version, so a failed merge leaves the previous version readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from tillroll.functions.dates import sale_day
from tillroll.functions.money import cents_to_dollars, sum_cents
from tillroll.operators.merging import current_products, current_sales
from tillroll.operators.sizing import get_shuffle_partitions
from tillroll.operators.validation import filter_valid_sales
from tillroll.sources.layout import Inputs
from tillroll.sources.snapshots import SnapshotTable


def merge_sales(
    sales: DataFrame, folder: str, load_id: str, buckets: int | None = None
) -> DataFrame:
    """Upsert a load's valid sales into the current sales table (one row per sale), and return it.

    The table is bucketed by sale id, by default with one bucket per shuffle partition. A small load
    reads and rewrites only the buckets it touches. When consecutive loads touch every bucket, only
    the incoming load is shuffled. Valid rows without a sale id are written to
    ``set_aside/<load_id>``.
    """
    bucket_spec = ("sale_id", buckets or get_shuffle_partitions(sales.sparkSession))
    table = SnapshotTable(
        sales.sparkSession, f"{folder}/current", bucket_by=bucket_spec
    )
    valid_df = filter_valid_sales(sales)
    _set_aside(valid_df.filter(col("sale_id").isNull()), folder, load_id)
    return table.update(valid_df, lambda existing: current_sales(existing, valid_df))


def merge_products(
    initial: DataFrame, updates: DataFrame, folder: str, load_id: str
) -> DataFrame:
    """Upsert the updates into the stored product list, and return it.

    The first merge starts from ``initial``. Rows without a product id are written to
    ``set_aside/<load_id>``.
    """
    table = SnapshotTable(updates.sparkSession, f"{folder}/current")
    is_missing_id = col("product_id").isNull()
    _set_aside(updates.filter(is_missing_id), folder, load_id)
    existing = table.read()
    if existing is None:
        existing = initial
        _set_aside(initial.filter(is_missing_id), folder, "initial_list")
    return table.write(current_products(existing, updates))


def update_price_list(inputs: Inputs, folder: str, load_id: str) -> DataFrame:
    """Merge the product updates into the list used for pricing, and return the new list.

    After the first merge, the snapshot table is the source of truth and the input folder is only a
    copy. If writing that copy fails partway, rerunning this function repairs it.
    """
    merged = merge_products(
        inputs.products.read(), inputs.product_updates.read(), folder, load_id
    )
    inputs.products.write(merged)
    return merged


def merge_revenue(report: DataFrame, folder: str, load_id: str) -> None:
    """Add a load of report rows to the stored revenue totals.

    Totals are stored per load, sale day and arrival date, so earlier sales are never reread. The
    merge is idempotent: reapplying a load replaces its own totals.
    """
    table = SnapshotTable(report.sparkSession, folder)
    totals = (
        report.groupBy(sale_day().alias("sale_day"), "arrival_date")
        .agg(sum_cents().alias("cents"))
        .withColumn("load_id", lit(load_id))
    )
    existing = table.read()
    if existing is not None:
        totals = totals.unionByName(existing.filter(col("load_id") != load_id))
    table.write(totals)


def restated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current and first-reported revenue per sale day from the stored totals."""
    totals = SnapshotTable(spark, folder).read()
    if totals is None:
        raise FileNotFoundError(f"no revenue has been merged into {folder}")
    return (
        totals.groupBy("sale_day", "arrival_date")
        .agg(F.sum("cents").alias("cents"))
        .groupBy("sale_day")
        .agg(
            cents_to_dollars(F.sum("cents")).alias("revenue_usd"),
            F.min("arrival_date").alias("first_arrival"),
            F.max("arrival_date").alias("last_arrival"),
            cents_to_dollars(min_by("cents", "arrival_date")).alias("first_usd"),
            (count("*") - 1).alias("restatements"),
        )
    )


def _set_aside(df: DataFrame, folder: str, load_id: str) -> None:
    if not load_id.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"a load id takes letters, digits, '-' and '_', not {load_id!r}"
        )
    df.write.mode("overwrite").parquet(f"{folder}/set_aside/{load_id}")
