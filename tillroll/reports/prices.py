"""Point-in-time price and exchange rate reports, and the impact of price updates on sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, try_divide

from tillroll.functions.money import line_amount, to_usd
from tillroll.functions.text import normalize_name
from tillroll.operators.enrichment import get_best_rates, price_sales
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import max_row_per_key
from tillroll.operators.timeline import as_of_join
from tillroll.operators.validation import filter_valid_sales


def priced_as_of_sale(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Price each valid sale as of its sale date, leaving nulls where no price was in effect."""
    prices = products.unionByName(updates).withColumnRenamed(
        "product_updated_date", "price_date"
    )
    return as_of_join(
        filter_valid_sales(sales),
        prices,
        "product_id",
        "sale_date",
        "price_date",
        "product_price",
    ).select(
        "sale_id",
        "product_id",
        "quantity_sold",
        "sale_date",
        "arrival_date",
        "product_price",
        "price_date",
        line_amount().alias("sale_amount"),
    )


def usd_as_of_sale(
    sales: DataFrame, products: DataFrame, rate_history: DataFrame
) -> DataFrame:
    """Convert priced sales to USD at the latest positive rate on or before each sale date."""
    rates = rate_history.filter(col("exchange_rate") > 0).withColumnsRenamed(
        {"currency_code": "sale_currency", "currency_updated_date": "rate_date"}
    )
    sales_with_rates = as_of_join(
        filter_valid_sales(sales),
        rates,
        "sale_currency",
        "sale_date",
        "rate_date",
        "exchange_rate",
    )
    return price_sales(sales_with_rates, products).select(
        "sale_id",
        "product_id",
        "sale_date",
        "sale_currency",
        "sale_amount",
        "exchange_rate",
        "rate_date",
        to_usd(col("sale_amount"), col("exchange_rate")).alias("amount_usd"),
    )


def reprice_impact(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute the sales impact of repricing each product whose latest update changes its price."""

    def get_latest_prices(df: DataFrame, prefix: str) -> DataFrame:
        prices = df.select(
            "product_id",
            col("product_updated_date").alias(f"{prefix}_date"),
            col("product_price").alias(f"{prefix}_price"),
        ).dropna()
        return max_row_per_key(
            prices, ["product_id"], [f"{prefix}_date", f"{prefix}_price"]
        )

    sales_by_product = (
        filter_valid_sales(sales)
        .groupBy("product_id")
        .agg(count("*").alias("valid_rows"), F.sum("quantity_sold").alias("units"))
    )
    price_delta = col("new_price").cast("double") - col("old_price")
    return (
        get_latest_prices(products, "old")
        .join(get_latest_prices(updates, "new"), "product_id")
        .filter((col("new_date") > col("old_date")) & (price_delta != 0))
        .join(sales_by_product, "product_id", "left")
        .fillna(0, ["valid_rows", "units"])
        .select(
            "product_id",
            "old_price",
            "new_price",
            "valid_rows",
            "units",
            # A price cut with no sales yields -0.0; adding zero normalizes it to 0.0.
            (price_delta * col("units") + 0).alias("amount_change"),
        )
    )


def recovered_sales(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Price the valid sales that had no match in the product list, using the product updates."""
    new_products = max_row_per_key(
        updates.filter(col("product_price").isNotNull()),
        ["product_id"],
        ["product_updated_date", "product_price", "product_name"],
    ).join(products.select("product_id").distinct(), "product_id", "anti")
    return price_sales(filter_valid_sales(sales), new_products)


def cross_currency_gaps(products: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the USD price range for each normalized product name listed in multiple currencies."""
    currency_col = "product_price_currency"
    valid_products = products.filter(
        col("product_id").isNotNull() & (col("product_price") > 0)
    )
    usd_price = col("product_price") / col("best_rate")
    return (
        lookup_join(valid_products, get_best_rates(rates, currency_col), currency_col)
        .withColumn("name_key", normalize_name(col("product_name")))
        .filter(col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(
            count_distinct("product_id").alias("products"),
            count_distinct(currency_col).alias("currencies"),
            F.min(usd_price).alias("min_usd"),
            F.max(usd_price).alias("max_usd"),
        )
        .filter(col("currencies") > 1)
        .withColumn("price_ratio", try_divide("max_usd", "min_usd"))
    )


def unsold_products(
    products: DataFrame, sales: DataFrame, recent_days: int = 14
) -> DataFrame:
    """Return listed products with no sales in the ``recent_days`` up to the latest arrival date."""
    sales_by_product = (
        filter_valid_sales(sales)
        .filter(col("quantity_sold") > 0)
        .groupBy("product_id")
        .agg(
            F.max("arrival_date").alias("last_arrival"),
            F.sum("quantity_sold").alias("earlier_units"),
        )
    )
    days_since_last_sale = datediff(
        sales.agg(F.max("arrival_date")).scalar(), "last_arrival"
    )
    return (
        products.select("product_id")
        .dropna()
        .distinct()
        .join(sales_by_product, "product_id", "left")
        .filter(col("last_arrival").isNull() | (days_since_last_sale >= recent_days))
        .fillna(0, ["earlier_units"])
    )
