"""Split delimited lines into fields and parse numeric values.

Spark's casts accept input that is invalid in a data file (``NaN``, ``1d``, tabs), so each parser validates
the format first. Leading and trailing spaces are ignored, and malformed values become null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, replace, split, trim, when

FIELD_SEPARATOR = "::"

# Patterns for an id (18 digits always fit in a bigint), an unsigned decimal and a signed number.
_ID_PATTERN = r"[0-9]{1,18}"
_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_NUMBER_PATTERN = rf"[+-]?{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?"


def _parse_field(field: Column, pattern: str, data_type: str) -> Column:
    return when(field.rlike(rf"\A *{pattern} *\z"), field).try_cast(data_type)


def parse_id(field: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return _parse_field(field, _ID_PATTERN, "bigint")


def parse_decimal(field: Column) -> Column:
    """Parse an unsigned decimal such as ``4`` or ``3.50`` as a double."""
    return _parse_field(field, _DECIMAL_PATTERN, "double")


def parse_number(field: Column) -> Column:
    """Parse a finite number with optional sign and exponent, such as ``-3.1e-06``, as a double."""
    number = _parse_field(field, _NUMBER_PATTERN, "double")
    return when(is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def is_blank(line: Column) -> Column:
    """Return true if the line is null, empty or contains only spaces."""
    return line.isNull() | (trim(line) == "")


def split_fields(
    line: Column, limit: int = -1, separator: str = FIELD_SEPARATOR
) -> Column:
    """Split a line into fields from left to right. Quoting is not supported."""
    return split(line, re.escape(separator), limit)


def split_fixed_fields(
    line: Column, count: int, pad: str | None = "", separator: str = FIELD_SEPARATOR
) -> list[Column]:
    """Split into exactly ``count`` fields, filling missing ones with ``pad``. Extra separators stay in the last."""
    fields = split_fields(line, count, separator)
    return [coalesce(get(fields, index), lit(pad)) for index in range(count)]


def replace_separator(
    line: Column, replacement: str = "\t", separator: str = FIELD_SEPARATOR
) -> Column:
    """Replace the field separator, for tools that only support single-character delimiters."""
    return replace(line, lit(separator), lit(replacement))
