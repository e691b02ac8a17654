"""Data quality reports for the sales feed: completeness, lag, duplicates, gaps and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    grouping,
    lead,
    lit,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StringType

from tillroll import schemas
from tillroll.functions.dates import arrival_lag_days
from tillroll.functions.text import is_padded
from tillroll.operators.joins import lookup_join, filter_by_keys
from tillroll.operators.ranking import quantiles
from tillroll.operators.sampling import stratified_sample
from tillroll.operators.validation import is_complete, sale_status, filter_valid_sales
from tillroll.sources.storage import materialize


def vendor_quality(sales: DataFrame) -> DataFrame:
    """Count incomplete rows per vendor.

    A row with a null vendor is attributed to the maximum ``vendor_id`` among rows of the same sale.
    """
    with_vendor = sales.filter(col("vendor_id").isNotNull())
    without_vendor = sales.filter(col("vendor_id").isNull())
    count_exprs = [
        count("*").alias("row_count"),
        count_if(col("quantity_sold").isNull()).alias("missing_quantity"),
        count_if(col("vendor_id").isNull()).alias("missing_vendor"),
        count_if(~is_complete()).alias("incomplete"),
    ]
    vendor_by_sale = with_vendor.groupBy("sale_id").agg(
        F.max("vendor_id").alias("vendor_id")
    )
    attributed_counts = (
        without_vendor.groupBy("sale_id")
        .agg(*count_exprs)
        .join(
            filter_by_keys(vendor_by_sale, without_vendor, "sale_id"), "sale_id", "left"
        )
        .drop("sale_id")
    )
    direct_counts = with_vendor.groupBy("vendor_id").agg(*count_exprs)
    return (
        direct_counts.unionByName(attributed_counts)
        .groupBy("vendor_id")
        .agg(*(F.sum(name).alias(name) for name in direct_counts.columns[1:]))
        .withColumn("incomplete_share", col("incomplete") / col("row_count"))
    )


def resent_sales(sales: DataFrame) -> DataFrame:
    """Return sales that passed validation more than once and are therefore double-counted."""
    versions = (
        filter_valid_sales(sales)
        .filter(col("sale_id").isNotNull())
        .groupBy(*schemas.SALE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("arrival_date").alias("first_arrival"),
            F.max("arrival_date").alias("last_arrival"),
        )
    )
    return (
        versions.groupBy("sale_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum(col("quantity_sold") * col("copies")).alias("units_counted"),
        )
        .filter(col("copies") > 1)
    )


def arrival_lags(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize arrival lag per daily batch. Lag percentiles exclude future-dated sales."""
    lag = col("lag")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return quantiles(
        sales.select("arrival_date", arrival_lag_days().alias("lag")),
        ["arrival_date"],
        "lag",
        {"median_lag": 50, "p95_lag": 95, "max_lag": 100},
        F.sum("rows").alias("row_count"),
        count_rows_where(lag.isNull()).alias("undated"),
        count_rows_where(lag < 0).alias("future"),
        count_rows_where(lag > late_after_days).alias("late"),
        among=lag >= 0,
    ).select(
        "arrival_date",
        "row_count",
        "undated",
        "future",
        "late",
        "median_lag",
        "p95_lag",
        "max_lag",
    )


def column_profile(sales: DataFrame) -> DataFrame:
    """Return null, exact distinct, top-value and padded-value counts per daily batch and column.

    Grouping sets count the values of all columns in a single pass, preserving their data types.
    The profile is materialized so that this aggregation runs in small tasks.
    """
    columns = schemas.SALE_COLUMNS
    string_columns = [
        name for name in columns if isinstance(sales.schema[name].dataType, StringType)
    ]
    value_counts = sales.groupingSets(
        [["arrival_date", name] for name in columns], "arrival_date", *columns
    ).agg(
        count("*").alias("rows"),
        coalesce(*(when(grouping(name) == 0, name) for name in columns)).alias(
            "column_name"
        ),
    )
    is_not_null = greatest(*(col(name).isNotNull() for name in columns))
    row_count = col("rows")
    profile = value_counts.groupBy("arrival_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(is_not_null, 0).otherwise(row_count)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, row_count).otherwise(0)).alias("top_count"),
        F.sum(when(is_padded(coalesce(*string_columns)), row_count).otherwise(0)).alias(
            "padded_count"
        ),
    )
    return materialize(profile)


def vendor_gaps(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """Find date ranges with no rows from a vendor, between its first row and the latest batch."""
    vendor_window = Window.partitionBy("vendor_id").orderBy("arrival_date")
    latest_arrival_date = sales.agg(F.max("arrival_date")).scalar()
    return (
        sales.filter(col("vendor_id").isNotNull())
        .groupBy("vendor_id", "arrival_date")
        .count()
        .withColumns(
            {
                "heard_again": lead("arrival_date").over(vendor_window),
                "rows_on_return": lead("count").over(vendor_window),
            }
        )
        .withColumn(
            "gap_end", coalesce(date_sub("heard_again", 1), latest_arrival_date)
        )
        .select(
            "vendor_id",
            date_add("arrival_date", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "arrival_date").alias("silent_days"),
            "rows_on_return",
        )
        .filter(col("silent_days") >= min_days)
    )


def quantity_outliers(
    sales: DataFrame, min_rows: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return valid sales with a quantity over ``iqr_multiplier`` IQRs outside the product's IQR."""
    valid_sales = filter_valid_sales(sales).filter(col("product_id").isNotNull())
    quartiles = quantiles(
        valid_sales,
        ["product_id"],
        "quantity_sold",
        {"q1": 25, "q3": 75},
        F.sum("rows").alias("sales"),
    ).filter(col("sales") >= min_rows)
    margin = iqr_multiplier * greatest(col("q3").cast("long") - col("q1"), lit(1))
    return (
        lookup_join(valid_sales, materialize(quartiles), "product_id")
        .filter(~col("quantity_sold").between(col("q1") - margin, col("q3") + margin))
        .select(
            "sale_id",
            "product_id",
            "vendor_id",
            "arrival_date",
            "quantity_sold",
            "q1",
            "q3",
        )
    )


def dump_alerts(sales: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Flag daily batches under half the baseline size or over 1.5 times the baseline hold rate."""
    daily_counts = sales.groupBy("arrival_date").agg(
        count("*").alias("row_count"), count_if(~is_complete()).alias("held")
    )
    # With one row per day, the unpartitioned window is small. Thresholds are checked by
    # cross-multiplying counts, which keeps the comparisons exact.
    baseline_window = Window.orderBy(unix_date("arrival_date")).rangeBetween(
        -baseline_days, -1
    )
    with_baseline = daily_counts.withColumns(
        {
            "days_before": count("*").over(baseline_window),
            "rows_before": F.sum("row_count").over(baseline_window),
            "held_before": F.sum("held").over(baseline_window),
        }
    )
    row_count = col("row_count").cast("decimal(18)")
    held_count = col("held").cast("decimal(18)")
    is_low_volume = row_count * 2 * col("days_before") < col("rows_before")
    has_high_hold_rate = held_count * 2 * col("rows_before") > row_count * 3 * col(
        "held_before"
    )
    return with_baseline.select(
        "arrival_date",
        "row_count",
        (col("held") / col("row_count")).alias("held_share"),
        try_divide("rows_before", "days_before").alias("usual_rows"),
        (col("held_before") / col("rows_before")).alias("usual_share"),
        coalesce(is_low_volume, lit(False)).alias("too_small"),
        coalesce(has_high_hold_rate, lit(False)).alias("too_incomplete"),
    )


def audit_sample(
    sales: DataFrame, sample_one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample, stratified by arrival date and valid or held status."""
    with_status = sales.withColumn("status", sale_status())
    return stratified_sample(
        with_status, ["arrival_date", "status"], sample_one_in, seed
    )
