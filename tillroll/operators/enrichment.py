"""Enrich valid sales with product prices, vendor names and US dollar amounts.

All three lookups are inner joins on exact string keys. Sales with an unmatched key are dropped,
and duplicate lookup keys duplicate their sales; ``reports.matching`` reports both cases. Columns
that a function does not reference, such as ``arrival_date``, pass through.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll import schemas
from tillroll.functions.money import line_amount, to_usd
from tillroll.operators.joins import HotKeySampler, lookup_join
from tillroll.operators.validation import filter_valid_sales


def price_sales(
    valid_sales: DataFrame, products: DataFrame, sampler: HotKeySampler | None = None
) -> DataFrame:
    """Add the product name and recompute the amount as list price times quantity.

    The price is assumed to be in the sale's currency. ``sampler`` is passed to
    ``joins.lookup_join`` as ``like``.
    """
    return _reorder_columns(
        _join_products(valid_sales, products, sampler),
        schemas.PRICED_COLUMNS,
        valid_sales,
    )


def add_vendor_names(
    sales: DataFrame, vendors: DataFrame, sampler: HotKeySampler | None = None
) -> DataFrame:
    """Append ``vendor_name``. ``sampler`` is passed to ``joins.lookup_join`` as ``like``."""
    return lookup_join(
        sales, vendors.select("vendor_id", "vendor_name"), "vendor_id", like=sampler
    )


def convert_to_usd(
    sales: DataFrame, rates: DataFrame, sampler: HotKeySampler | None = None
) -> DataFrame:
    """Append the exchange rate columns and ``amount_usd``. Rates apply regardless of their date."""
    rate_lookup = rates.withColumn("sale_currency", col("currency_code"))
    return lookup_join(sales, rate_lookup, "sale_currency", like=sampler).withColumns(
        {
            "sale_amount": col("sale_amount").cast("double"),
            "amount_usd": to_usd(col("sale_amount"), col("exchange_rate")),
        }
    )


def enrich_priced(
    priced_sales: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add vendor names and USD amounts to priced sales, giving the USD zone's 14-column schema."""
    sampler = HotKeySampler(priced_sales, "vendor_id", "sale_currency")
    usd_sales = convert_to_usd(
        add_vendor_names(priced_sales, vendors, sampler), rates, sampler
    )
    return _reorder_columns(usd_sales, schemas.USD_COLUMNS, priced_sales)


def select_report_columns(usd_sales: DataFrame) -> DataFrame:
    """Drop the four exchange rate columns from USD sales."""
    return usd_sales.drop(*schemas.column_names(schemas.RATES_SCHEMA_TEXT))


def build_sales_report(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the report from sales that are already complete, without backfilling."""
    sampler = HotKeySampler(sales, "product_id", "vendor_id", "sale_currency")
    priced_sales = price_sales(filter_valid_sales(sales), products, sampler)
    usd_sales = convert_to_usd(
        add_vendor_names(priced_sales, vendors, sampler), rates, sampler
    )
    return _reorder_columns(
        select_report_columns(usd_sales), schemas.REPORT_COLUMNS, sales
    )


def detailed_report(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the ``build_sales_report`` rows with the price and vendor address, for analysis."""
    prices = products.select("product_id", "product_price", "product_price_currency")
    sampler = HotKeySampler(sales, "product_id", "vendor_id", "sale_currency")
    priced_sales = _join_products(filter_valid_sales(sales), prices, sampler)
    return convert_to_usd(
        lookup_join(priced_sales, vendors, "vendor_id", like=sampler), rates, sampler
    )


def get_best_rates(rates: DataFrame, currency_col: str) -> DataFrame:
    """Return the highest positive rate per currency, as ``(<currency_col>, best_rate)``."""
    return (
        rates.filter(col("exchange_rate") > 0)
        .groupBy(col("currency_code").alias(currency_col))
        .agg(F.max("exchange_rate").alias("best_rate"))
    )


def _join_products(
    valid_sales: DataFrame, products: DataFrame, sampler: HotKeySampler | None
) -> DataFrame:
    return lookup_join(valid_sales, products, "product_id", like=sampler).withColumn(
        "sale_amount", line_amount()
    )


def _reorder_columns(
    df: DataFrame, columns: list[str], source_df: DataFrame
) -> DataFrame:
    return df.select(
        *columns, *(name for name in source_df.columns if name not in columns)
    )
