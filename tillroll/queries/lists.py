"""Queries about the product, vendor and exchange rate reference tables and their updates."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.merges import merge_products
from tillroll.reports import prices, vendors
from tillroll.sources.storage import create_scratch_folder
from tillroll.sources.tables import TableCatalog


def upsert_product_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the price updates into a persisted copy of the product table."""
    tables = TableCatalog(spark, tables_dir)
    output_dir = create_scratch_folder(spark, "products")
    return merge_products(
        tables.products, tables.product_updates, output_dir, "updates"
    )


def price_as_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every valid sale with the price in effect at the time of sale."""
    tables = TableCatalog(spark, tables_dir)
    return prices.priced_as_of_sale(
        tables.sales, tables.products, tables.product_updates
    )


def usd_at_sale_date_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert priced sales to USD using the exchange rate as of the sale date."""
    tables = TableCatalog(spark, tables_dir)
    return prices.usd_as_of_sale(tables.sales, tables.products, tables.rate_history)


def reprice_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calculate how much each product's sales would change at its updated price."""
    tables = TableCatalog(spark, tables_dir)
    return prices.reprice_impact(tables.sales, tables.products, tables.product_updates)


def recover_dropped_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return priced sales for products that appear only in the product updates."""
    tables = TableCatalog(spark, tables_dir)
    return prices.recovered_sales(tables.sales, tables.products, tables.product_updates)


def cross_currency_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the USD price range of items listed in multiple currencies."""
    tables = TableCatalog(spark, tables_dir)
    return prices.cross_currency_gaps(tables.products, tables.rates)


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return listed products with no sales in the last two weeks."""
    tables = TableCatalog(spark, tables_dir)
    return prices.unsold_products(tables.products, tables.sales)


def vendor_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each version of a vendor's name and address with its validity period."""
    tables = TableCatalog(spark, tables_dir)
    return vendors.address_history(tables.vendors, tables.vendor_updates)


def duplicate_vendor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group vendor IDs that belong to the same business."""
    return vendors.duplicate_groups(TableCatalog(spark, tables_dir).vendors)


def vendor_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return weekly vendor retention, with cohorts defined by the week of first sale."""
    tables = TableCatalog(spark, tables_dir)
    return vendors.cohort_retention(tables.sales, tables.vendors)
