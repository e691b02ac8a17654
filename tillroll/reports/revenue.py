"""Revenue aggregations by day, geography, product and vendor.

Most functions take the output of ``operators.enrichment.detailed_report``. Amounts are rounded to
cents before they are summed, so the totals reconcile with the report itself.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    grouping,
    lag,
    lit,
    unix_date,
    when,
)

from tillroll.functions.dates import sale_day, week_start
from tillroll.functions.money import cents_to_dollars, sum_cents, sum_usd
from tillroll.operators.ranking import running_totals, top_per_group
from tillroll.operators.validation import filter_valid_sales

_GEO_COLUMNS = ("country", "state", "city")


def by_day_and_currency(report: DataFrame) -> DataFrame:
    """Aggregate row count, units, local amount and USD revenue by sale day and currency."""
    return report.groupBy(sale_day().alias("sale_day"), "sale_currency").agg(
        count("*").alias("row_count"),
        F.sum("quantity_sold").alias("units"),
        coalesce(F.sum("sale_amount"), lit(0.0)).alias("local_amount"),
        sum_usd().alias("revenue_usd"),
    )


def by_run_date(report: DataFrame) -> DataFrame:
    """Aggregate rows and USD revenue by run date, to reconcile a stored report with its loads."""
    return report.groupBy("arrival_date").agg(
        count("*").alias("row_count"), sum_usd().alias("revenue_usd")
    )


def by_geography(report: DataFrame) -> DataFrame:
    """Aggregate revenue by vendor city, with state and country subtotals and a grand total.

    Sales are pre-aggregated by vendor, so only those totals are expanded for each grouping set.
    """
    geo_cols = [col(f"vendor_add_{name}").alias(name) for name in _GEO_COLUMNS]
    vendor_totals = report.groupBy(*geo_cols, "vendor_id").agg(
        count("*").alias("rows"), sum_cents().alias("cents")
    )
    measures = [
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        count_distinct("vendor_id").alias("vendor_count"),
        cents_to_dollars(coalesce(F.sum("cents"), lit(0.0))).alias("revenue_usd"),
    ]
    level = coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(_GEO_COLUMNS))
    )
    subtotals = vendor_totals.groupingSets(
        [_GEO_COLUMNS[:depth] for depth in (3, 2, 1)], *_GEO_COLUMNS
    ).agg(level.alias("level"), *measures)
    # Computed separately because a rollup would omit the grand total on empty input.
    grand_total = vendor_totals.agg(lit("total").alias("level"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *_GEO_COLUMNS, "row_count", "vendor_count", "revenue_usd"
    )


def top_products_per_country(report: DataFrame, size: int = 10) -> DataFrame:
    """Return the top products by revenue in each vendor country, breaking ties by lowest ID."""
    totals = report.groupBy(
        col("vendor_add_country").alias("country"), "product_id"
    ).agg(F.sum("quantity_sold").alias("units"), sum_usd().alias("revenue_usd"))
    return top_per_group(
        totals, ["country"], [desc("revenue_usd"), "product_id"], size
    ).select("country", "rank_no", "product_id", "units", "revenue_usd")


def abc_classes(
    report: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    totals = (
        report.groupBy("product_id")
        .agg(sum_cents().alias("cents"))
        .filter(col("cents") > 0)
    )
    ranked = running_totals(
        totals,
        [],
        [desc("cents"), "product_id"],
        {"rank_no": lit(1), "up_to": col("cents")},
    )
    scaled_prior_cents = (col("up_to") - col("cents")) * 100
    total_cents = col("up_to_total")
    return ranked.select(
        "product_id",
        "rank_no",
        cents_to_dollars(col("cents")).alias("revenue_usd"),
        (col("up_to") / total_cents).alias("cumulative_share"),
        when(scaled_prior_cents < total_cents * a_percent, "A")
        .when(scaled_prior_cents < total_cents * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def vendor_trailing(report: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily, trailing-window and cumulative revenue for each vendor and sale day."""
    daily = (
        report.filter(col("sale_date").isNotNull())
        .groupBy("vendor_id", sale_day().alias("sale_day"))
        .agg(sum_cents().alias("cents"))
    )
    window = Window.partitionBy("vendor_id").orderBy(unix_date("sale_day"))
    return daily.select(
        "vendor_id",
        "sale_day",
        cents_to_dollars(col("cents")).alias("revenue_usd"),
        cents_to_dollars(F.sum("cents").over(window.rangeBetween(1 - days, 0))).alias(
            "trailing_usd"
        ),
        cents_to_dollars(F.sum("cents").over(window)).alias("running_usd"),
    )


def weekly_product_change(sales: DataFrame) -> DataFrame:
    """Compute each product's valid units per calendar week of sale and week-over-week growth."""
    weekly = (
        filter_valid_sales(sales)
        .dropna(subset=["product_id", "sale_date"])
        .groupBy("product_id", week_start(sale_day()).alias("week_start"))
        .agg(
            F.sum("quantity_sold").alias("units"),
            count_distinct("vendor_id").alias("vendor_count"),
        )
    )
    window = Window.partitionBy("product_id").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    prev_units = col("previous_units")
    return weekly.withColumn(
        "previous_units", when(is_consecutive, lag("units").over(window)).otherwise(0)
    ).withColumn(
        "growth", when(prev_units > 0, (col("units") - prev_units) / prev_units)
    )
