"""Strict, null-on-failure parsers for the numbers, dates and codes found in raw text.

Spark's casts are too lenient for this: they accept ``7d`` and ``NaN`` as numbers and ``2019`` as a
date. Each parser therefore validates its input against a pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    lit,
    nullif,
    replace,
    substring,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

from safralake.functions.columns import ColumnOrName, as_column
from safralake.functions.text import regexp_extract_or_null

_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)

# Data loggers write the sentinel -9999 for a failed measurement; values at or below this
# threshold are treated as missing.
MISSING_READING_THRESHOLD = -9990


def parse_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double; else null."""
    return regexp_extract_or_null(text, _NUMBER_PATTERN).cast("double")


def parse_decimal(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Parse a number as a decimal type, rounding half up; null on overflow."""
    return regexp_extract_or_null(text, _NUMBER_PATTERN).try_cast(data_type)


def parse_integer(text: ColumnOrName, data_type: DataType | str = "int") -> Column:
    """Parse an integer, including forms like ``24.0``; null if it is fractional or overflows."""
    decimal_value = parse_decimal(text, "decimal(38,18)")
    int_value = decimal_value.try_cast(data_type)
    return when(decimal_value == int_value, int_value)


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number with either decimal separator: ``12,5`` and ``12.5`` are both 12.5."""
    return parse_number(replace(text, lit(","), lit(".")))


def parse_br_number(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Parse a number in Brazilian format, such as ``1.234,56``."""
    return parse_decimal(translate(text, ",.", "."), data_type)


def nullify_invalid_reading(value: Column) -> Column:
    """Replace the data logger's sentinel for a failed measurement with null."""
    threshold = lit(float(MISSING_READING_THRESHOLD))
    return nullif(greatest(value, threshold), threshold)


def parse_reading(text: ColumnOrName) -> Column:
    """Parse a raw sensor field, handling decimal commas and the missing-value sentinel."""
    return nullify_invalid_reading(parse_decimal_comma(text))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in the exact format ``yyyy-MM-dd``."""
    text = as_column(text)
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_logger_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy/MM/dd`` or ``yyyy-MM-dd`` date, ignoring surrounding whitespace."""
    date_str = regexp_extract_or_null(
        text, r"(?U)^\s*+((?!0000)[0-9]{4}([-/])[0-9]{2}\2[0-9]{2})\s*+\z"
    )
    return replace(date_str, lit("/"), lit("-")).try_cast("date")


def parse_hour(text: ColumnOrName) -> Column:
    """Parse the hour (0-23) from a string in the exact format ``HH00 UTC`` or ``HH:00``."""
    text = as_column(text)
    valid_values = [
        f"{hour:02d}{suffix}" for hour in range(24) for suffix in ("00 UTC", ":00")
    ]
    return when(text.isin(valid_values), substring(text, 1, 2).try_cast("int"))


def is_municipality_code(text: ColumnOrName) -> Column:
    """Return whether the string is exactly seven digits."""
    return as_column(text).rlike(r"^[0-9]{7}\z")


def parse_municipality_code(text: ColumnOrName) -> Column:
    """Parse a seven-digit municipality code as an integer."""
    return when(is_municipality_code(text), as_column(text).try_cast("int"))


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string with the strict parser for ``data_type``, or ``try_cast`` if it has none."""
    type_name = data_type.simpleString()
    if isinstance(data_type, StringType):
        return as_column(text)
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, type_name)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, type_name)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return as_column(text).try_cast(type_name)
