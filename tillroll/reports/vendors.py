"""Vendor reports: address history, duplicate detection and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    sequence,
    struct,
)

from tillroll.functions.dates import week_start
from tillroll.functions.text import normalize_name
from tillroll.operators.components import connected_components
from tillroll.operators.joins import skew_safe_join, lookup_join
from tillroll.operators.ranking import max_row_per_key
from tillroll.operators.timeline import with_nearest_non_null
from tillroll.operators.validation import filter_valid_sales
from tillroll.schemas import VENDOR_ATTRIBUTES
from tillroll.sources.storage import materialize


def address_history(vendors: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of vendor names and addresses.

    Each version applies from ``valid_from`` up to ``valid_to``. An unchanged record does not
    create a new version, but reverting to an earlier address does.
    """
    records = vendors.unionByName(updates).withColumnRenamed(
        "vendor_updated_date", "valid_from"
    )
    keys = ["vendor_id", "valid_from"]
    deduplicated = max_row_per_key(records.dropna(subset=keys), keys, VENDOR_ATTRIBUTES)
    attributes = struct(*VENDOR_ATTRIBUTES)
    changes = (
        with_nearest_non_null(deduplicated, *keys, attributes, "previous")
        .filter(~attributes.eqNullSafe(col("previous")))
        .drop("previous")
    )
    return with_nearest_non_null(
        changes, *keys, col("valid_from"), "valid_to", ahead=True
    ).select("vendor_id", *VENDOR_ATTRIBUTES, "valid_from", "valid_to")


def duplicate_groups(vendors: DataFrame) -> DataFrame:
    """Group vendor IDs that match transitively on zip code and either name or street.

    IDs that share a match key are each linked to the smallest of them, rather than pairwise.
    """
    vendors_with_id = vendors.filter(col("vendor_id").isNotNull())
    key_cols = ["zip", "kind", "text"]
    match_keys = (
        vendors_with_id.select(
            "vendor_id",
            normalize_name(col("vendor_add_zip")).alias("zip"),
            normalize_name(col("vendor_name")).alias("name"),
            normalize_name(col("vendor_add_street")).alias("street"),
        )
        .unpivot(["vendor_id", "zip"], ["name", "street"], "kind", "text")
        .dropna()
    )
    min_ids = match_keys.groupBy(*key_cols).agg(F.min("vendor_id").alias("b"))
    roots = connected_components(
        lookup_join(match_keys, min_ids, key_cols).withColumnRenamed("vendor_id", "a")
    )
    groups = roots.groupBy(col("root").alias("group_id"))
    group_sizes = groups.agg((count("*") + 1).alias("group_size"))
    members = (
        vendors_with_id.select("vendor_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "vendor_id"), "vendor_id", "left")
        .select("vendor_id", coalesce("root", "vendor_id").alias("group_id"))
    )
    return skew_safe_join(members, group_sizes, "group_id", "left").fillna(
        1, ["group_size"]
    )


def cohort_retention(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute weekly retention of listed vendors, in cohorts by their first week with sales."""
    vendor_weeks = (
        filter_valid_sales(sales)
        .select("vendor_id", week_start(col("arrival_date")).alias("week"))
        .distinct()
        .join(vendors.select("vendor_id").distinct(), "vendor_id", "semi")
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("vendor_id")))
    )
    active_counts = vendor_weeks.groupBy(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
    ).agg(count("*").alias("active_vendors"))
    # Materialize because it is used twice, and so that vendor_weeks is computed in small tasks.
    active_counts = materialize(active_counts)
    latest_arrival = sales.agg(F.max("arrival_date")).scalar()
    week_spine = (
        active_counts.groupBy("cohort_week")
        .agg(F.max("active_vendors").alias("cohort_size"))
        .withColumn(
            "last_week", (datediff(latest_arrival, "cohort_week") / 7).cast("int")
        )
        .withColumn("weeks_since", explode(sequence(lit(0), "last_week")))
    )
    return (
        week_spine.join(active_counts, ["cohort_week", "weeks_since"], "left")
        .fillna(0, ["active_vendors"])
        .withColumn("retention", col("active_vendors") / col("cohort_size"))
        .drop("last_week")
    )
