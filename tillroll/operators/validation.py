"""Completeness checks for sales, and hold reasons for the sales that fail them.

A sale is complete when its quantity and vendor are both non-null. Nothing else is checked: a
negative quantity, a blank vendor or a missing sale id all pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillroll.settings import HoldReasons

REQUIRED_FIELDS = ("quantity_sold", "vendor_id")


def is_complete() -> Column:
    """Return whether a sale has both required fields. The result is never null."""
    return col("quantity_sold").isNotNull() & col("vendor_id").isNotNull()


def hold_reason(reasons: HoldReasons = HoldReasons()) -> Column:
    """Return the hold reason for the first missing field, or null for a complete sale."""
    return when(col("quantity_sold").isNull(), reasons.quantity).when(
        col("vendor_id").isNull(), reasons.vendor
    )


def sale_status() -> Column:
    """Return ``valid`` for a complete sale and ``held`` otherwise."""
    return when(is_complete(), "valid").otherwise("held")


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that have both required fields."""
    return sales.filter(is_complete())


def filter_incomplete_sales(sales: DataFrame) -> DataFrame:
    """Return exactly the sales that ``filter_valid_sales`` excludes."""
    return sales.filter(~is_complete())


def get_held_sales(sales: DataFrame, reasons: HoldReasons = HoldReasons()) -> DataFrame:
    """Return the incomplete sales with a ``hold_reason`` column."""
    return filter_incomplete_sales(sales).withColumn(
        "hold_reason", hold_reason(reasons)
    )
