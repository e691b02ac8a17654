"""Queries about revenue and incrementally loaded tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.enrichment import detailed_report
from tillroll.plans import merges
from tillroll.plans.star import SalesStarSchema
from tillroll.queries import SECOND_LOAD_DATE
from tillroll.reports import revenue
from tillroll.sources.storage import create_scratch_folder
from tillroll.sources.tables import TableCatalog


def daily_revenue_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return revenue by sale date and currency."""
    return revenue.by_day_and_currency(_report(spark, tables_dir))


def revenue_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up revenue by vendor city, state and country, with a grand total."""
    return revenue.by_geography(_report(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each vendor country."""
    return revenue.top_products_per_country(_report(spark, tables_dir))


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue."""
    return revenue.abc_classes(_report(spark, tables_dir))


def vendor_trailing_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vendor's daily, trailing seven-day and cumulative revenue."""
    return revenue.vendor_trailing(_report(spark, tables_dir))


def weekly_product_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the week-over-week change in units sold per product."""
    return revenue.weekly_product_change(TableCatalog(spark, tables_dir).sales)


def incremental_revenue_merge(
    spark: SparkSession, tables_dir: str, second_load: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Merge two loads into persisted totals and show how late-arriving sales restated each day."""
    output_dir = create_scratch_folder(spark, "revenue")
    sales, *reference_dfs = TableCatalog(spark, tables_dir).sales_and_lists
    # Split before joining, since Spark cannot push a filter below a join that spreads a skewed key.
    for load_id, load_df in _split_into_loads(sales, second_load).items():
        merges.merge_revenue(
            detailed_report(load_df, *reference_dfs), output_dir, load_id
        )
    return merges.restated_revenue(spark, output_dir)


def upsert_current_sales(
    spark: SparkSession, tables_dir: str, second_load: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Upsert two loads into a persisted table with one current row per sale."""
    output_dir = create_scratch_folder(spark, "sales")
    for load_id, load_df in _split_into_loads(
        TableCatalog(spark, tables_dir).sales, second_load
    ).items():
        current_sales = merges.merge_sales(load_df, output_dir, load_id)
    return current_sales


def load_sales_star(
    spark: SparkSession, tables_dir: str, second_load: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Load the star schema with the reference tables, then with their updates, and read it back."""
    tables = TableCatalog(spark, tables_dir)
    star = SalesStarSchema(spark, create_scratch_folder(spark, "star"))
    initial_load, incremental_load = _split_into_loads(
        tables.sales, second_load
    ).items()
    star.load(*initial_load, tables.products, tables.vendors)
    star.load(*incremental_load, tables.product_updates, tables.vendor_updates)
    return star.described_facts()


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detailed_report(*TableCatalog(spark, tables_dir).sales_and_lists)


def _split_into_loads(df: DataFrame, second_load: date) -> dict[str, DataFrame]:
    is_initial_load = col("arrival_date") < second_load
    return {"earlier": df.filter(is_initial_load), "later": df.filter(~is_initial_load)}
