"""Models for held sales: predict the probability of a correction and impute missing fields."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    desc,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    rint,
    struct,
    when,
)

from tillroll.models.effects import EffectsModel, fit_effects
from tillroll.operators.ranking import top_per_group
from tillroll.operators.replay import with_first_correction
from tillroll.operators.validation import filter_incomplete_sales, filter_valid_sales


def predict_release_probabilities(
    sales: DataFrame, start_date: date, end_date: date, within_days: int = 7
) -> DataFrame:
    """Predict the probability that each held sale is corrected within ``within_days`` days.

    Scores sales held from ``start_date`` to ``end_date``, inclusive. The model is trained on
    earlier holds whose outcome was known before ``start_date``. It uses which fields are missing
    and the historical correction rates of the vendor and the product.
    """
    history = sales.filter(col("arrival_date") < start_date)
    train_df = _build_hold_examples(
        history.filter(col("arrival_date") < start_date - timedelta(days=within_days))
    )
    outcomes = with_first_correction(train_df, history, "held_on", "corrected_on")
    label = when(datediff("corrected_on", "held_on") <= within_days, 1.0).otherwise(0.0)
    model = fit_effects(
        outcomes, label, {"gap": 10, "vendor_id": 5, "product_id": 60}, 0.5
    )
    holds = _build_hold_examples(
        sales.filter(col("arrival_date").between(start_date, end_date))
    )
    clipped = least(greatest(F.round("chance", 6), lit(0.01)), lit(0.99))
    return model.predict(holds, "chance").select(
        "sale_id", "held_on", clipped.alias("release_probability")
    )


def fit_log_quantity(sales: DataFrame) -> EffectsModel:
    """Fit product and vendor effects to log quantity, using valid sales with a positive quantity."""
    train_df = filter_valid_sales(sales).filter(
        (col("quantity_sold") > 0) & col("product_id").isNotNull()
    )
    return fit_effects(
        train_df, log("quantity_sold"), {"product_id": 1, "vendor_id": 2}
    )


def estimate_quantities(sales: DataFrame, since: date) -> DataFrame:
    """Estimate a whole-unit quantity for each product-vendor pair seen on or after ``since``."""
    model = fit_log_quantity(sales.filter(col("arrival_date") < since))
    pairs = sales.filter(col("arrival_date") >= since).select("product_id", "vendor_id")
    units = greatest(rint(exp("log_quantity")), lit(1.0))
    return model.predict(pairs.dropna().distinct(), "log_quantity").select(
        "product_id", "vendor_id", units.alias("estimated_quantity")
    )


def rank_likely_vendors(
    sales: DataFrame, since: date, size: int = 3, half_life_days: float = 21
) -> DataFrame:
    """Rank the most likely vendors of each product seen on or after ``since``, using earlier sales.

    Recent sales are weighted more heavily, because vendors can become inactive. Products with fewer
    than ``size`` known vendors fall back to the vendors with the most sales overall.
    """
    train_df = filter_valid_sales(sales).filter(
        (col("arrival_date") < since) & col("product_id").isNotNull()
    )
    # Integer weights sum to the same total in any order, which keeps ties deterministic.
    weight = ceil(
        1000 * F.pow(0.5, datediff(lit(since), "arrival_date") / half_life_days)
    )
    pairs = train_df.groupBy("product_id", "vendor_id").agg(
        F.sum(weight).alias("weight")
    )
    top_overall = (
        train_df.groupBy("vendor_id")
        .agg(count("*").alias("overall"))
        .orderBy(desc("overall"), "vendor_id")
        .limit(size)
        .agg(collect_list(struct("vendor_id", "overall")))
    )
    products = (
        sales.filter(col("arrival_date") >= since)
        .select("product_id")
        .dropna()
        .distinct()
    )
    top_by_product = top_per_group(
        pairs, ["product_id"], [desc("weight"), "vendor_id"], size
    )
    fallback = products.withColumn("top", top_overall.scalar()).select(
        "product_id", inline("top")
    )
    candidates = (
        top_by_product.join(products, "product_id", "semi")
        .unionByName(fallback, allowMissingColumns=True)
        .groupBy("product_id", "vendor_id")
        .agg(F.max("weight").alias("weight"), F.max("overall").alias("overall"))
    )
    order_cols = [desc("weight"), desc("overall"), "vendor_id"]
    return top_per_group(candidates, ["product_id"], order_cols, size).select(
        "product_id", "rank_no", "vendor_id"
    )


def _build_hold_examples(sales: DataFrame) -> DataFrame:
    """Aggregate incomplete sales into one feature row per sale ID and arrival date."""
    return (
        filter_incomplete_sales(sales)
        .filter(col("sale_id").isNotNull())
        .groupBy("sale_id", col("arrival_date").alias("held_on"))
        .agg(
            F.max("product_id").alias("product_id"),
            F.max("vendor_id").alias("vendor_id"),
            concat_ws(
                "+",
                when(count("quantity_sold") == 0, "quantity"),
                when(count("vendor_id") == 0, "vendor"),
            ).alias("gap"),
        )
    )
