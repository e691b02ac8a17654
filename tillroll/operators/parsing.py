"""Parse raw dump lines into typed rows, recording each line's parse error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, trim, when
from pyspark.sql.types import StringType, StructType

from tillroll.functions.fields import split_fields, strict_cast

# Error codes for invalid values in the standard fields. Other fields default to "bad_<name>".
_PARSE_ERROR_CODES = {
    "quantity_sold": "bad_quantity",
    "sale_date": "bad_date",
    "sale_amount": "bad_amount",
}


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank ``line``, adding the schema's columns and a ``fault`` column.

    Fields are mapped by position and never trimmed. Missing, empty and malformed fields become
    null, and extra fields are dropped. ``fault`` is the first error code, or null if there is none.
    """
    tokenized = lines.filter(trim("line") != "").withColumn(
        "_fields", split_fields(col("line"))
    )
    typed = tokenized.withColumns(
        {
            field.name.lower(): strict_cast(get("_fields", position), field.dataType)
            for position, field in enumerate(schema)
        }
    )
    return typed.withColumn("fault", _first_parse_error(schema)).drop("_fields")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines permissively, returning the schema's columns, then the other input columns."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return validate_lines(lines, schema).select(
        *(name.lower() for name in schema.names), *passthrough_cols
    )


def _first_parse_error(schema: StructType) -> Column:
    field_count = size("_fields")
    error_code = when(field_count < len(schema), "too_few_fields").when(
        field_count > len(schema), "too_many_fields"
    )
    for position, field in enumerate(schema):
        if not isinstance(field.dataType, StringType):
            name = field.name.lower()
            cast_failed = (get("_fields", position) != "") & col(name).isNull()
            error_code = error_code.when(
                cast_failed, _PARSE_ERROR_CODES.get(name, f"bad_{name}")
            )
    return error_code
