"""Sketch-based approximations for aggregates that need a full shuffle to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillroll.functions.dates import week_start
from tillroll.operators.bloom import build_filter, probe_filter
from tillroll.operators.validation import filter_valid_sales

# Maps each output column to the key column whose distinct count it estimates.
_DISTINCT_COUNT_COLUMNS = {
    "sale_count": "sale_id",
    "product_count": "product_id",
    "vendor_count": "vendor_id",
}

# HyperLogLog with 2^14 registers: 8 kB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Return the row count and a bounded-size HLL sketch per key column for each arrival date."""

    def build_sketch(key: str) -> Column:
        # Hash first: the sketch ignores empty strings, which must count as a distinct value here.
        return hll_sketch_agg(
            when(col(key).isNotNull(), xxhash64(key)), _HLL_LG_CONFIG_K
        )

    return sales.groupBy("arrival_date").agg(
        count("*").alias("row_count"),
        *(build_sketch(key).alias(key) for key in _DISTINCT_COUNT_COLUMNS.values()),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and overall (``all``) distinct sales, products and vendors from sketches."""
    agg_exprs = [coalesce(F.sum("row_count"), lit(0)).alias("row_count")]
    for name, key in _DISTINCT_COUNT_COLUMNS.items():
        agg_exprs.append(hll_sketch_estimate(hll_union_agg(key)).alias(name))
    by_week = sketches.groupBy(
        week_start(col("arrival_date")).cast("string").alias("period")
    )
    return by_week.agg(*agg_exprs).unionByName(
        sketches.agg(lit("all").alias("period"), *agg_exprs)
    )


def amount_quantiles(report: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the USD sale amount per currency."""
    percentiles = percentile_approx(
        "amount_usd", [0.5, 0.9, 0.99], math.ceil(1 / relative_error)
    )
    return (
        report.filter(col("amount_usd").isNotNull())
        .groupBy("sale_currency")
        .agg(count("*").alias("row_count"), percentiles.alias("estimates"))
        .select(
            "sale_currency",
            "row_count",
            *(
                col("estimates")[i].alias(f"p{p}_usd")
                for i, p in enumerate((50, 90, 99))
            ),
        )
    )


def find_heavy_hitters(
    sales: DataFrame,
    columns: Sequence[str] = ("vendor_id", "product_id", "sale_id"),
    min_support: float = 0.005,
) -> DataFrame:
    """Return every value with a row share of at least ``min_support``, and none below half of it.

    Frequent-item sketches are built per day and then merged, so the input rows are never shuffled.
    The count error of a k-item sketch is at most 3.5 / k of the rows, and k is chosen to keep that
    within a quarter of ``min_support``. The filter threshold is midway between the two bounds.
    """
    max_items_tracked = math.ceil(14 / min_support)
    top_k = math.ceil(2 / min_support) + 1

    def build_sketch(column: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", col(column), lit(max_items_tracked)
        ).alias(column)

    def estimate_top_k(column: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", col(column), lit(max_items_tracked)
        )
        return call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias(
            column
        )

    daily_sketches = sales.groupBy("arrival_date").agg(
        count("*").alias("rows"), *map(build_sketch, columns)
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    return (
        daily_sketches.groupBy(lit("all").alias("period"))
        .agg(F.sum("rows").alias("rows"), *map(estimate_top_k, columns))
        .unpivot("rows", list(columns), "field_name", "top")
        .select("rows", "field_name", inline("top"))
        .filter(
            col("item").isNotNull() & (col("count") >= col("rows") * min_support * 0.75)
        )
        .drop("rows")
        .toDF("field_name", "key_value", "estimated_rows")
    )


def build_accepted_ids_filter(sales: DataFrame) -> DataFrame:
    """Build a Bloom filter of valid sale IDs, using about 1.5 bytes per ID."""
    return build_filter(filter_valid_sales(sales), "sale_id")


def screen_sales(sales: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count rows per sale ID and flag IDs that may already be accepted, with no false negatives."""
    by_sale_id = sales.filter(col("sale_id").isNotNull()).groupBy("sale_id")
    return probe_filter(
        by_sale_id.agg(count("*").alias("row_count")),
        "sale_id",
        bloom_filter,
        "maybe_seen",
    )
