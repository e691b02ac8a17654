"""Approximate queries over the sales feed, and queries backed by ML models.

The models train on rows that arrived before a cutoff date and predict for those after it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.models import anomalies, demand, holds, recommendations, segments
from tillroll.operators.enrichment import detailed_report
from tillroll.plans import summaries
from tillroll.queries import SECOND_LOAD_DATE
from tillroll.reports import estimates
from tillroll.sources.storage import create_scratch_folder
from tillroll.sources.tables import TableCatalog

LAST_WEEK_START = date(2024, 3, 11)
LAST_FORTNIGHT_START = date(2024, 3, 4)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist daily sketches and use them to estimate weekly and overall distinct key counts."""
    sales = TableCatalog(spark, tables_dir).sales
    sketches = summaries.update_daily_sketches(
        sales, create_scratch_folder(spark, "sketches")
    )
    return estimates.estimate_distinct_counts(sketches)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate percentiles of the USD sale amount per currency."""
    return estimates.amount_quantiles(
        detailed_report(*TableCatalog(spark, tables_dir).sales_and_lists)
    )


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most frequent vendor, product and sale IDs in the feed."""
    return estimates.find_heavy_hitters(TableCatalog(spark, tables_dir).sales)


def approx_seen_sales(
    spark: SparkSession, tables_dir: str, since: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Persist a Bloom filter of IDs accepted before ``since`` and check later rows against it."""
    sales = TableCatalog(spark, tables_dir).sales
    is_new = col("arrival_date") >= since
    bloom_filter = summaries.store_accepted_ids(
        sales.filter(~is_new), create_scratch_folder(spark, "accepted")
    )
    return estimates.screen_sales(sales.filter(is_new), bloom_filter)


def predict_hold_release(
    spark: SparkSession,
    tables_dir: str,
    first: date = SECOND_LOAD_DATE,
    last: date = date(2024, 3, 10),
) -> DataFrame:
    """Predict the probability that each newly held sale is corrected within a week."""
    return holds.predict_release_probabilities(
        TableCatalog(spark, tables_dir).sales, first, last
    )


def estimate_missing_quantity(
    spark: SparkSession, tables_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Estimate sale quantities by product and vendor."""
    return holds.estimate_quantities(TableCatalog(spark, tables_dir).sales, since)


def suggest_missing_vendor(
    spark: SparkSession, tables_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Return the three most likely vendors for each product."""
    return holds.rank_likely_vendors(TableCatalog(spark, tables_dir).sales, since)


def forecast_product_units(
    spark: SparkSession, tables_dir: str, week_start: date = LAST_WEEK_START
) -> DataFrame:
    """Forecast units sold per product for the week beginning on ``week_start``."""
    return demand.forecast_units(TableCatalog(spark, tables_dir).sales, week_start)


def segment_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster vendors into five segments by volume, range, regularity and feed quality."""
    tables = TableCatalog(spark, tables_dir)
    return segments.segment_vendors(tables.sales, tables.vendors)


def recommend_vendor_products(
    spark: SparkSession, tables_dir: str, before: date = LAST_FORTNIGHT_START
) -> DataFrame:
    """Recommend five products that each vendor has not sold yet."""
    tables = TableCatalog(spark, tables_dir)
    return recommendations.recommend_products(
        tables.sales, tables.products, tables.vendors, before
    )


def flag_unusual_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every valid sale with its anomaly score and the main reason for that score."""
    return anomalies.score_sales(*TableCatalog(spark, tables_dir).sales_and_lists)
