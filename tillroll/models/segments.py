"""Vendor segmentation by sales activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log1p

from tillroll.sources.storage import materialize

_FEATURE_COLUMNS = ["row_count", "product_count", "active_days", "missing_share"]


def vendor_activity(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute volume, product range, active days and data quality per known vendor with sales."""
    return (
        sales.groupBy("vendor_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("product_id").alias("product_count"),
            count_distinct("arrival_date").alias("active_days"),
            (count_if(col("quantity_sold").isNull()) / count("*")).alias(
                "missing_share"
            ),
        )
        .join(vendors.select("vendor_id").distinct(), "vendor_id", "semi")
    )


def segment_vendors(
    sales: DataFrame, vendors: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster vendors with k-means on standardised activity features. Segment ids are arbitrary.

    The row and product counts span orders of magnitude, so they are log-transformed.
    """
    activity = materialize(vendor_activity(sales, vendors))
    if len(activity.select(*_FEATURE_COLUMNS).distinct().take(2)) < 2:
        return activity.withColumn("segment", lit(0))
    assembler = VectorAssembler(
        inputCols=["volume", "range", *_FEATURE_COLUMNS[2:]], outputCol="raw"
    )
    assembled = assembler.transform(
        activity.withColumns(
            {"volume": log1p("row_count"), "range": log1p("product_count")}
        )
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        scaled
    )
    return model.transform(scaled).select("vendor_id", *_FEATURE_COLUMNS, "segment")
