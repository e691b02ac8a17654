"""Queries about the feed's data quality and its referential integrity with the reference tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import feed, matching
from tillroll.sources.tables import TableCatalog


def vendor_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vendor's share of incomplete rows."""
    return feed.vendor_quality(TableCatalog(spark, tables_dir).sales)


def resent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales that passed validation more than once."""
    return feed.resent_sales(TableCatalog(spark, tables_dir).sales)


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the lag between sale and arrival for each daily batch."""
    return feed.arrival_lags(TableCatalog(spark, tables_dir).sales)


def landing_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count null, distinct and padded values per daily batch and column."""
    return feed.column_profile(TableCatalog(spark, tables_dir).sales)


def vendor_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return gaps of three or more days in which a vendor sent no rows."""
    return feed.vendor_gaps(TableCatalog(spark, tables_dir).sales)


def quantity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return valid sales whose quantity is an outlier for their product."""
    return feed.quantity_outliers(TableCatalog(spark, tables_dir).sales)


def dump_quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each daily batch's row count and completeness with the preceding week."""
    return feed.dump_alerts(TableCatalog(spark, tables_dir).sales)


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of each daily batch's valid and held rows."""
    return feed.audit_sample(TableCatalog(spark, tables_dir).sales)


def unmatched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return valid sales that are dropped by a lookup join."""
    return matching.unmatched_sales(*TableCatalog(spark, tables_dir).sales_and_lists)


def stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each daily batch's row counts from landing to report."""
    return matching.stage_reconciliation(
        *TableCatalog(spark, tables_dir).sales_and_lists
    )


def repeated_reference_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duplicate product, vendor and currency keys in the reference tables."""
    return matching.duplicate_keys(*TableCatalog(spark, tables_dir).sales_and_lists)


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return join keys in sales that differ from a reference key only by case or whitespace."""
    return matching.near_miss_keys(*TableCatalog(spark, tables_dir).sales_and_lists)


def currency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the revenue error from sales whose currency differs from the price currency."""
    return matching.currency_mismatch(*TableCatalog(spark, tables_dir).sales_and_lists)


def incoming_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales whose source amount differs from list price times quantity."""
    tables = TableCatalog(spark, tables_dir)
    return matching.amount_mismatches(tables.sales, tables.products)
