"""Weekly demand forecasts, in units per product."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    floor,
    least,
    lit,
    log,
    when,
)

from tillroll.functions.dates import sale_day
from tillroll.operators.joins import skew_safe_join
from tillroll.operators.validation import filter_valid_sales


def forecast_units(
    sales: DataFrame, week_start: date, decay: float = 0.8, bulk_factor: float = 6
) -> DataFrame:
    """Forecast units for the seven days from ``week_start``, using sales that arrived before it.

    The forecast is an exponentially weighted mean of all earlier weeks, each weighted ``decay``
    times the following one. Bulk orders are poor predictors, so each sale's quantity is capped at
    ``bulk_factor`` times its product's geometric mean quantity. Weeks before the first dump are
    excluded rather than treated as zero demand.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    history = (
        filter_valid_sales(sales)
        .filter((col("arrival_date") < week_start) & (col("quantity_sold") > 0))
        .dropna(subset=["product_id", "sale_date"])
    )
    age_weeks = floor((datediff(lit(week_start), sale_day()) - 1) / 7)
    counts = history.groupBy(
        "product_id", "quantity_sold", when(age_weeks >= 0, age_weeks).alias("age")
    ).count()
    geometric_mean = exp(F.sum(log("quantity_sold") * col("count")) / F.sum("count"))
    limits = counts.groupBy("product_id").agg(
        (geometric_mean * bulk_factor).alias("limit")
    )

    last_week = when(col("age") == 0, col("quantity_sold") * col("count")).otherwise(0)
    weighted = least("quantity_sold", "limit") * col("count") * F.pow(decay, "age")
    history_days = datediff(
        lit(week_start), history.agg(F.min("arrival_date")).scalar()
    )
    forecast = coalesce("weighted", lit(0.0)) / _total_weight(col("days_known"), decay)
    return (
        skew_safe_join(counts, limits, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum(last_week).alias("last_week_units"), F.sum(weighted).alias("weighted")
        )
        .withColumn("days_known", history_days)
        .select(
            "product_id",
            "last_week_units",
            F.round(forecast, 4).alias("forecast_units"),
        )
    )


def _total_weight(history_days: Column, decay: float) -> Column:
    """Sum the weekly weights, prorating the oldest week by the number of days the dumps cover."""
    oldest_weight = F.pow(decay, floor(history_days / 7))
    return (1 - oldest_weight) / (1 - decay) + oldest_weight * (history_days % 7) / 7
