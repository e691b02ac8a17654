"""Schemas of the feeds and zones.

Column names are spelled as they appear in file headers. DataFrames use them in lowercase.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Type names supported in schema text. Timestamps are wall-clock times without a time zone.
_TYPES_BY_NAME = {
    "StringType": StringType(),
    "IntegerType": IntegerType(),
    "TimestampType": TimestampNTZType(),
    "DoubleType": DoubleType(),
}

# Schema of a sales dump, in the format parsed by ``schema_from_text``.
LANDING_SCHEMA_TEXT = (
    "Sale_ID StringType,Product_ID StringType,Quantity_Sold IntegerType,Vendor_ID StringType,"
    "Sale_Date TimestampType,Sale_Amount DoubleType,Sale_Currency StringType"
)

# DDL schemas of the three reference lists and the enriched zones, with columns in file order.
PRODUCTS_SCHEMA = (
    "Product_ID string, Product_Name string, Product_Price int, Product_Price_Currency string, "
    "Product_updated_date timestamp_ntz"
)
VENDORS_SCHEMA = (
    "Vendor_ID string, Vendor_Name string, Vendor_Add_Street string, Vendor_Add_City string, "
    "Vendor_Add_State string, Vendor_Add_Country string, Vendor_Add_Zip string, "
    "Vendor_Updated_Date timestamp_ntz"
)
RATES_SCHEMA_TEXT = (
    "Currency string, Currency_Code string, Exchange_Rate double, "
    "Currency_Updated_Date timestamp_ntz"
)
PRICED_SCHEMA_TEXT = (
    "Sale_ID string, Product_ID string, Product_Name string, Quantity_Sold int, "
    "Vendor_ID string, Sale_Date timestamp_ntz, Sale_Amount bigint, Sale_Currency string"
)
USD = (
    "Sale_ID string, Product_ID string, Product_Name string, Quantity_Sold int, "
    "Vendor_ID string, Sale_Date timestamp_ntz, Sale_Amount double, Sale_Currency string, "
    "Vendor_Name string, Currency string, Currency_Code string, Exchange_Rate double, "
    "Currency_Updated_Date timestamp_ntz, Amount_USD double"
)
REPORT_SCHEMA_TEXT = (
    "Sale_ID string, Product_ID string, Product_Name string, Quantity_Sold int, "
    "Vendor_ID string, Sale_Date timestamp_ntz, Sale_Amount double, Sale_Currency string, "
    "Vendor_Name string, Amount_USD double"
)

# DDL schema of the malformed lines rejected from a dump or a reference list.
REJECTED_SCHEMA_TEXT = "File_Name string, Line_No bigint, Raw_Line string"


def column_names(ddl: str) -> list[str]:
    """Return the lowercase DataFrame column names of one of the schema strings above."""
    return [column.split()[0].lower() for column in ddl.split(",")]


SALE_COLUMNS = column_names(LANDING_SCHEMA_TEXT)
PRICED_COLUMNS = column_names(PRICED_SCHEMA_TEXT)
USD_COLUMNS = column_names(USD)
REPORT_COLUMNS = column_names(REPORT_SCHEMA_TEXT)
VENDOR_ATTRIBUTES = column_names(VENDORS_SCHEMA)[1:-1]


def schema_from_text(text: str) -> StructType:
    """Build a schema from comma-separated ``name Type`` pairs. Every column is nullable."""
    return StructType([_parse_field(declaration) for declaration in text.split(",")])


def _parse_field(declaration: str) -> StructField:
    match declaration.split():
        case [name, type_name] if type_name in _TYPES_BY_NAME:
            return StructField(name, _TYPES_BY_NAME[type_name])
        case [name, type_name]:
            raise ValueError(
                f"column {name!r} has unknown type {type_name!r}; use one of {', '.join(_TYPES_BY_NAME)}"
            )
    raise ValueError(f"expected 'name Type' in schema text, found {declaration!r}")
