"""Anomaly scores for valid sales, with the main contributing feature.

Each feature of a sale is binned relative to its context: the quantity against the expected quantity
for the product and vendor, the sale currency against the price currency, and so on. A bin's score
measures how much rarer it is than the feature's most frequent bin, and the feature scores are
summed. This is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log,
    log2,
    map_from_entries,
    map_values,
    rint,
    struct,
    when,
)

from tillroll.functions.dates import arrival_lag_days
from tillroll.functions.money import line_amount, to_usd
from tillroll.models.holds import fit_log_quantity
from tillroll.operators.enrichment import get_best_rates
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import max_row_per_key
from tillroll.operators.validation import filter_valid_sales
from tillroll.sources.storage import materialize

ANOMALY_FEATURES = ("vendor", "product", "quantity", "currency", "delay")

# A feature is reported as the main reason only if it is at least this many times rarer than usual.
_MIN_REASON_RARITY = 10

# Sentinel bins, outside the range of any log2-scaled bin.
_UNKNOWN, _IMPOSSIBLE = -100, -101


def score_sales(
    sales: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    rates: DataFrame,
    review_rarity: float = 1000,
) -> DataFrame:
    """Return valid sales with ``list_usd``, ``score``, ``main_reason`` and ``needs_review`` added.

    A score of s means the sale is about exp(s) times rarer than a typical one. Sales at least
    ``review_rarity`` times rarer are flagged for review. ``main_reason`` is null for typical sales.
    """
    binned = materialize(
        _with_feature_bins(filter_valid_sales(sales), products, vendors, rates)
    )
    counts = (
        binned.unpivot([], list(ANOMALY_FEATURES), "aspect", "band")
        .groupBy("aspect", "band")
        .count()
    )
    # There are at most a few dozen bins, so their counts fit in a scalar with one map per feature.
    histograms = counts.agg(
        struct(
            *(
                map_from_entries(
                    collect_list(
                        when(col("aspect") == feature, struct("band", "count"))
                    )
                ).alias(feature)
                for feature in ANOMALY_FEATURES
            )
        )
    )

    def score_feature(feature: str) -> Column:
        histogram = col("histograms")[feature]
        return log(array_max(map_values(histogram)) / histogram[col(feature)])

    scored = binned.withColumn("histograms", histograms.scalar()).withColumns(
        {feature: score_feature(feature) for feature in ANOMALY_FEATURES}
    )
    score = sum(map(col, ANOMALY_FEATURES))
    max_score = greatest(*ANOMALY_FEATURES)
    reason = coalesce(
        *(when(col(feature) == max_score, feature) for feature in ANOMALY_FEATURES)
    )
    return scored.select(
        *sales.columns,
        "list_usd",
        score.alias("score"),
        when(max_score >= math.log(_MIN_REASON_RARITY), reason).alias("main_reason"),
        (score >= math.log(review_rarity)).alias("needs_review"),
    )


def _with_feature_bins(
    valid_sales: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame
) -> DataFrame:
    order_cols = ["product_updated_date", "product_price", "product_price_currency"]
    prices = max_row_per_key(
        products, ["product_id"], order_cols, lit(True).alias("product_listed")
    )
    listed_vendors = vendors.select(
        "vendor_id", lit(True).alias("vendor_listed")
    ).distinct()

    # Join vendor and product attributes per pair first, so the sales are shuffled only once.
    pair_counts = materialize(
        valid_sales.groupBy("vendor_id", "product_id").agg(count("*").alias("together"))
    )
    pairs = fit_log_quantity(valid_sales).predict(pair_counts, "usual_log_quantity")
    for lookup_df, join_key in ((prices, "product_id"), (listed_vendors, "vendor_id")):
        pairs = lookup_join(pairs, lookup_df, join_key, "left", like=pair_counts)
    # An array makes the join key null-safe, so a sale with no product still matches its vendor.
    product_key = array("product_id")
    pairs = materialize(pairs.withColumn("_product", product_key).drop("product_id"))
    df = lookup_join(
        valid_sales.withColumn("_product", product_key),
        pairs,
        ["vendor_id", "_product"],
        "left",
    )
    df = lookup_join(
        df,
        get_best_rates(rates, "sale_currency"),
        "sale_currency",
        "left",
        like=valid_sales,
    )

    log2_ratio = rint((log("quantity_sold") - col("usual_log_quantity")) / math.log(2))
    lag = arrival_lag_days()
    bins = {
        "vendor": when(col("vendor_listed"), 0).otherwise(_UNKNOWN),
        "product": when(col("product_listed").isNull(), _UNKNOWN)
        .when(col("together") == 1, 1)
        .otherwise(0),
        "quantity": when(col("quantity_sold") > 0, log2_ratio).otherwise(_IMPOSSIBLE),
        "currency": when(col("best_rate").isNull(), _UNKNOWN)
        .when(col("sale_currency") != col("product_price_currency"), 1)
        .otherwise(0),
        "delay": when(lag.isNull(), _UNKNOWN)
        .when(lag < 0, _IMPOSSIBLE)
        .otherwise(floor(log2(greatest(lag, lit(1))))),
    }
    return df.select(
        *valid_sales.columns,
        to_usd(line_amount(), col("best_rate")).alias("list_usd"),
        *(bin_expr.cast("int").alias(feature) for feature, bin_expr in bins.items()),
    )
