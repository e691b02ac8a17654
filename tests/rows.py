"""Helpers for building small DataFrames and collecting results as multisets of tuples."""

from collections import Counter, namedtuple
from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas

SALE_SCHEMA = (
    "sale_id string, product_id string, quantity_sold int, vendor_id string, "
    "sale_date timestamp_ntz, sale_amount double, sale_currency string"
)
DUMP_SCHEMA = f"{SALE_SCHEMA}, arrival_date date"
HOLD_SCHEMA = f"{SALE_SCHEMA}, hold_reason string"
PRODUCTS, VENDORS, RATES = (
    ddl.lower()
    for ddl in (
        schemas.PRODUCTS_SCHEMA,
        schemas.VENDORS_SCHEMA,
        schemas.RATES_SCHEMA_TEXT,
    )
)

DEFAULT_SALE_DATE = datetime(2024, 2, 1)

Landed = namedtuple("Landed", schemas.column_names(DUMP_SCHEMA))


def make_sale(
    sale_id,
    quantity=1,
    vendor="V1",
    product="P1",
    sold=DEFAULT_SALE_DATE,
    amount=None,
    currency="USD",
):
    """Build a sale row, using defaults for any fields not given."""
    return (sale_id, product, quantity, vendor, sold, amount, currency)


def march(day: int) -> date:
    return date(2024, 3, day)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_by_value(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count rows by value, so that comparisons ignore order but not duplicates."""
    if isinstance(rows, DataFrame):
        selected_df = rows.select(*columns) if columns else rows
        return Counter(
            zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
        )
    return Counter(rows)


def to_dump_rows(sales_df: DataFrame) -> list[Landed]:
    """Collect a sales dump DataFrame as a list of named tuples."""
    return [Landed(*row) for row in count_by_value(sales_df).elements()]
