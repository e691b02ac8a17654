"""Quoting rules for delimited text: per-line predicates and quote-aware record splitting."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)


@dataclass(frozen=True)
class Dialect:
    """A field separator and a quote escaping style: doubled quotes or backslash escapes.

    All patterns use possessive quantifiers, so they run in linear time and cannot overflow the
    stack on long input.
    """

    separator: str
    backslash: bool = False

    def stands_alone(self, line: Column) -> Column:
        """Check whether a line is a complete record, allowing stray quotes as in ``12" tray``."""
        sep = self._cut
        unquoted_tail = rf"[^{self._cut}\r]*+"
        quoted_prefix = rf'"[^"\\{sep}\r]*+"'
        field_pattern = rf'(?:{self._quoted}(?={sep}|\r?\z)|(?:{quoted_prefix})?+(?!"){unquoted_tail})'
        is_plain = ~line.contains('"') & ~line.contains("\r")
        return is_plain | line.rlike(
            rf"(?s)\A(?:{field_pattern}{sep})*+{field_pattern}\r?\z"
        )

    def ends_in_quotes(self, line: Column) -> Column:
        """Check whether a line follows strict quoting and ends inside an unclosed quoted field."""
        return line.rlike(rf'(?s)\A{self._leading_fields}"{self._inside}\z')

    def ends_outside_quotes(self, line: Column) -> Column:
        """Check whether a line follows strict quoting and ends with a complete field."""
        return line.rlike(
            rf"(?s)\A{self._leading_fields}(?:{self._quoted}|{self._bare})\r?\z"
        )

    def count_separators(self, line: Column, quoted_too: bool = False) -> Column:
        """Count separators in a strictly quoted line, skipping quoted ones unless ``quoted_too``."""
        text = (
            line if quoted_too else regexp_replace(line, f'(?s)"{self._inside}"?', "")
        )
        return length(text) - length(replace(text, lit(self.separator)))

    def split(self, record: Column) -> Column:
        """Split a record into an array of unquoted fields. Use ``field`` to extract a value."""
        pattern = rf"(?s){self._cut}({self._quoted}(?={self._cut}|\z)|[^{self._cut}]*+)"
        raw_fields = regexp_extract_all(
            concat(lit(self.separator), record), lit(pattern)
        )
        unquoted_fields = transform(raw_fields, lambda field: self._unquoted(field))
        return when(record.contains('"'), unquoted_fields).otherwise(
            F.split(record, self._cut)
        )

    @staticmethod
    def field(record: Column, fields: Column, index: int) -> Column:
        """Return the field at ``index``: null if missing or empty, an empty string for ``""``."""
        text = get(fields, index)
        return when((text != "") | record.contains('"'), text)

    def _unquoted(self, field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        escape_pattern = r'(?:\\(?=["\\])|")(.)' if self.backslash else '"(")'
        is_quoted = field.startswith('"') & field.rlike(rf"(?s)\A{self._quoted}\z")
        return when(is_quoted, regexp_replace(inner, escape_pattern, "$1")).when(
            field != "", field
        )

    @property
    def _cut(self) -> str:
        return re.escape(self.separator)

    @property
    def _inside(self) -> str:
        return r'(?:[^"\\]++|\\.?+|"")*+' if self.backslash else '(?:[^"]++|"")*+'

    @property
    def _quoted(self) -> str:
        return f'"{self._inside}"'

    @property
    def _bare(self) -> str:
        return rf'[^"{self._cut}\r]*+'

    @property
    def _leading_fields(self) -> str:
        return f"(?:(?:{self._quoted}|{self._bare}){self._cut})*+"


PIPE_DIALECT = Dialect("|", backslash=True)
COMMA_DIALECT = Dialect(",")
