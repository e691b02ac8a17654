"""Expressions that split raw dump lines into fields and strictly cast them to typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when
from pyspark.sql.types import DataType

# The only formats accepted for each type. Spark's own casts also accept padding, exponents,
# type suffixes and partial dates, which indicate corrupt data in a sales dump.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
    "boolean": r"(?i:true|false)",
}

# Additional formats produced by lossless writers, including this library's.
_OUTPUT_TYPE_PATTERNS = {
    "double": r"-?[0-9]\.[0-9]+E-?[0-9]+|-?Infinity|NaN",
    "timestamp_ntz": _DATE_PATTERN
    + r"[T ]([0-9]{2}:){2}[0-9]{2}\.[0-9]{1,6}(Z|[+-][0-9]{2}:[0-9]{2})?",
}

_FIELD_PATTERN = r"""(?x)
    \| "?
    (   (?<=\|") [^"]* (?="(?:\||\z))    # the inside of a wholly quoted field
      | (?<=\|) [^|]*                     # or everything up to the next pipe
    ) "?
"""


def split_fields(line: Column) -> Column:
    """Split a pipe-delimited line into fields, stripping the quotes from fully quoted fields."""
    quote_aware_fields = regexp_extract_all(concat(lit("|"), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, r"\|"))


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string field to the given type, returning null if it is empty or malformed."""
    if data_type.simpleString() == "string":
        return when(text != "", text)
    return when(matches_type_format(text, data_type), text.try_cast(data_type))


def matches_type_format(
    text: Column, data_type: DataType, or_as_written: bool = False
) -> Column:
    """Check whether a string field matches the accepted format for a type.

    If ``or_as_written`` is set, also accept the output formats used by the text zones.
    """
    type_name = data_type.simpleString()
    pattern = _TYPE_PATTERNS[type_name]
    if or_as_written and type_name in _OUTPUT_TYPE_PATTERNS:
        pattern = f"{pattern}|{_OUTPUT_TYPE_PATTERNS[type_name]}"
    return text.rlike(rf"\A(?:{pattern})\z")
