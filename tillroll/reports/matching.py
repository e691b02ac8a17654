"""Reports on sales dropped, duplicated or mispriced by the product, vendor and rate lookups."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from tillroll.functions.money import line_amount, sum_usd
from tillroll.functions.text import normalize_key
from tillroll.operators.enrichment import get_best_rates, detailed_report
from tillroll.operators.joins import skew_safe_join, lookup_join
from tillroll.operators.validation import is_complete, filter_valid_sales

# Each entry is (reference table name, its join key, the foreign key column in sales).
_LOOKUPS = (
    ("product_list", "product_id", "product_id"),
    ("vendor_list", "vendor_id", "vendor_id"),
    ("usd_rates", "currency_code", "sale_currency"),
)


def unmatched_sales(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return valid sales that are dropped from the report, with a flag for each failed lookup."""
    return (
        _with_match_counts(filter_valid_sales(sales), products, vendors, rates)
        .select(
            "sale_id",
            "product_id",
            "vendor_id",
            "sale_currency",
            "arrival_date",
            (col("product_list") == 0).alias("no_product"),
            (col("vendor_list") == 0).alias("no_vendor"),
            (col("usd_rates") == 0).alias("no_rate"),
        )
        .filter(col("no_product") | col("no_vendor") | col("no_rate"))
    )


def stage_reconciliation(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count each daily batch's rows at every stage: ``reported = valid - dropped + multiplied``.

    Join cardinalities are computed by multiplying match counts, so the joins never fan out.
    """
    priced_count = is_complete().cast("long") * col("product_list")
    with_vendor_count = priced_count * col("vendor_list")
    reported_count = with_vendor_count * col("usd_rates")
    return (
        _with_match_counts(sales, products, vendors, rates)
        .groupBy("arrival_date")
        .agg(
            count("*").alias("landed"),
            count_if(is_complete()).alias("valid"),
            count_if(~is_complete()).alias("held"),
            F.sum(priced_count).alias("priced"),
            F.sum(with_vendor_count).alias("with_vendor"),
            F.sum(reported_count).alias("reported"),
            count_if(is_complete() & (reported_count == 0)).alias("dropped"),
            F.sum(greatest(reported_count - 1, lit(0))).alias("multiplied"),
        )
    )


def duplicate_keys(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return duplicate reference keys and the number of valid sales that each one fans out."""

    def find_duplicates(
        reference_df: DataFrame, table_name: str, key: str, foreign_key: str
    ) -> DataFrame:
        duplicates = (
            reference_df.filter(col(key).isNotNull())
            .groupBy(*reference_df.columns)
            .count()
            .groupBy(col(key).alias("key_value"))
            .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
            .filter(col("row_count") > 1)
        )
        sale_counts = (
            filter_valid_sales(sales)
            .groupBy(col(foreign_key).alias("key_value"))
            .count()
        )
        return duplicates.join(sale_counts, "key_value", "left").select(
            lit(table_name).alias("list_name"),
            *duplicates.columns,
            coalesce("count", lit(0)).alias("valid_rows"),
        )

    lookups = zip((products, vendors, rates), _LOOKUPS)
    return reduce(
        DataFrame.unionByName, (find_duplicates(df, *spec) for df, spec in lookups)
    )


def near_miss_keys(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Suggest a reference key for join keys that mismatch only by case or surrounding spaces."""
    lookups = zip((products, vendors, rates), _LOOKUPS)
    reference_keys = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(foreign_key).alias("field_name"), col(key).alias("raw_value"))
            for df, (_, key, foreign_key) in lookups
        ),
    ).distinct()
    unmatched_keys = (
        sales.unpivot(
            [],
            [foreign_key for _, _, foreign_key in _LOOKUPS],
            "field_name",
            "raw_value",
        )
        .groupBy("field_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .join(reference_keys, ["field_name", "raw_value"], "anti")
    )
    normalized_key = normalize_key(col("raw_value"))
    suggestions = reference_keys.groupBy(
        "field_name", normalized_key.alias("plain")
    ).agg(F.min("raw_value").alias("suggested_value"))
    # Make the join key non-nullable. Otherwise Spark pushes a null check below the aggregation
    # and evaluates the key normalization for every sale row.
    unmatched_keys = unmatched_keys.withColumn(
        "plain", coalesce(normalized_key, lit(""))
    )
    return skew_safe_join(unmatched_keys, suggestions, ["field_name", "plain"]).select(
        "field_name", "raw_value", "suggested_value", "row_count"
    )


def currency_mismatch(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare reported and corrected revenue where the sale and price currencies differ."""
    price_currency = "product_price_currency"
    totals = (
        detailed_report(sales, products, vendors, rates)
        .filter(col(price_currency) != col("sale_currency"))
        .groupBy("sale_currency", price_currency)
        .agg(
            count("*").alias("row_count"),
            sum_usd().alias("reported_usd"),
            F.sum("sale_amount").alias("amount"),
        )
    )
    return (
        totals.join(get_best_rates(rates, price_currency), price_currency, "left")
        .withColumn("corrected_usd", col("amount") / col("best_rate"))
        .select(
            "sale_currency",
            price_currency,
            "row_count",
            "reported_usd",
            "corrected_usd",
        )
    )


def amount_mismatches(
    sales: DataFrame, products: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return valid sales whose source amount differs from its replacement, price times quantity."""
    return (
        lookup_join(
            filter_valid_sales(sales).filter(col("sale_amount").isNotNull()),
            products,
            "product_id",
        )
        .select(
            "sale_id",
            "product_id",
            "vendor_id",
            "arrival_date",
            col("sale_amount").alias("sent_amount"),
            line_amount().alias("list_amount"),
            (col("sale_amount") - line_amount()).alias("difference"),
        )
        .filter(F.abs("difference") > tolerance)
    )


def _with_match_counts(sales: DataFrame, *reference_dfs: DataFrame) -> DataFrame:
    """Add a column named after each reference table with the number of rows the sale matches."""
    result = sales
    for reference_df, (table_name, key, foreign_key) in zip(reference_dfs, _LOOKUPS):
        key_counts = reference_df.groupBy(col(key).alias(foreign_key)).agg(
            count("*").alias(table_name)
        )
        result = lookup_join(
            result, key_counts, foreign_key, "left", like=sales
        ).fillna(0, [table_name])
    return result
