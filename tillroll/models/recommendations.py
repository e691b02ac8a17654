"""Recommend products that a vendor does not sell yet but similar vendors do.

To avoid pairwise vendor comparisons, each vendor is represented by a few signature products, and
vendors that share a signature form a peer group. An additional global group contains all vendors.
A product's score for a vendor is the highest share of sellers in any of the vendor's groups. The
top products by score are exact, and the cost is linear in the number of vendor-product pairs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit, log

from tillroll.operators.joins import skew_safe_join
from tillroll.operators.ranking import running_totals, top_per_group
from tillroll.operators.sizing import repeat_rows
from tillroll.sources.storage import materialize

_PAIR_COLUMNS = ["vendor_id", "product_id"]

# Pseudo-count added to each group's size, so that one seller in a group of two is not overrated.
_PEER_SMOOTHING = 3


def recommend_products(
    sales: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    cutoff_date: date,
    size: int = 5,
    signatures: int = 4,
) -> DataFrame:
    """Rank ``size`` new products per vendor, using sales that arrived before ``cutoff_date``.

    Only known vendors and products count. A vendor gets fewer recommendations only when it
    already sells nearly every product.
    """
    history = materialize(
        _count_vendor_product_sales(sales, products, vendors, cutoff_date)
    )
    memberships = materialize(_assign_peer_groups(history, signatures))
    group_sizes = memberships.groupBy("group").agg(count("*").alias("peers"))
    seller_counts = (
        skew_safe_join(history, memberships, "vendor_id")
        .groupBy("group", "product_id")
        .count()
    )
    popularity_order = [desc("count"), "product_id"]
    ranked = running_totals(
        seller_counts, ["group"], popularity_order, {"place": lit(1)}
    )
    rankings = skew_safe_join(ranked, group_sizes, "group")

    # The top own_products + size ranks yield enough new products even if the vendor's own rank first.
    # Spark's size estimate ignores the repeated rows, so hint a sort-merge join to avoid a broadcast.
    candidate_ranks = repeat_rows(
        memberships, col("own_products") + size, "place"
    ).hint("merge")
    scores = (
        skew_safe_join(candidate_ranks, rankings, ["group", "place"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max(col("count") / (col("peers") + _PEER_SMOOTHING)).alias("score"))
        .join(history, _PAIR_COLUMNS, "anti")
    )
    return top_per_group(
        scores, ["vendor_id"], [desc("score"), "product_id"], size
    ).select("vendor_id", "rank_no", "product_id")


def _count_vendor_product_sales(
    sales: DataFrame, products: DataFrame, vendors: DataFrame, cutoff_date: date
) -> DataFrame:
    """Count sales per vendor and product, keeping only known vendors and products."""
    pair_counts = (
        sales.filter((col("arrival_date") < cutoff_date) & (col("quantity_sold") > 0))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("sales"))
    )
    pair_counts = skew_safe_join(
        pair_counts, products.select("product_id").distinct(), "product_id", "semi"
    )
    return skew_safe_join(
        pair_counts, vendors.select("vendor_id").distinct(), "vendor_id", "semi"
    )


def _assign_peer_groups(history: DataFrame, signatures: int) -> DataFrame:
    """Return each vendor's peer groups, with its product count as ``own_products``."""
    product_counts = history.groupBy("vendor_id").agg(count("*").alias("own_products"))
    vendor_counts = history.groupBy("product_id").agg(count("*").alias("reach"))
    # TF-IDF weighting: a signature product is sold often by this vendor and by few other vendors.
    idf = log((product_counts.agg(count("*")).scalar() + 1) / col("reach"))
    weighted = skew_safe_join(history, vendor_counts, "product_id").withColumn(
        "weight", col("sales") * idf
    )
    memberships = (
        top_per_group(
            weighted, ["vendor_id"], [desc("weight"), "product_id"], signatures
        )
        .select("vendor_id", concat(lit("sellers of "), "product_id").alias("group"))
        .unionByName(product_counts.select("vendor_id", lit("everyone").alias("group")))
    )
    return memberships.join(product_counts, "vendor_id")
