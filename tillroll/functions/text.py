"""Key and name normalization, for matching values that differ only in case or spacing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim


def normalize_key(key: Column) -> Column:
    """Trim spaces and uppercase ASCII letters. Return null if the result is empty."""
    return _null_if_empty(translate(trim(key), ascii_lowercase, ascii_uppercase))


def normalize_name(name: Column) -> Column:
    """Trim and collapse spaces, and lowercase ASCII letters. Return null if the result is empty."""
    collapsed = regexp_replace(trim(name), " {2,}", " ")
    return _null_if_empty(translate(collapsed, ascii_uppercase, ascii_lowercase))


def is_padded(text: Column) -> Column:
    """Check whether a string has a leading or trailing space."""
    return text.startswith(" ") | text.endswith(" ")


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
