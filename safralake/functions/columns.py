"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def sql_literal(value: str | int | None) -> str:
    """Format a string, integer or None as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def array_literal(values: Iterable[str | int | None]) -> Column:
    """Build an array literal with a single JVM call rather than one per element."""
    return expr(f"array({', '.join(map(sql_literal, values))})")


def map_values(
    key: ColumnOrName, mapping: Mapping, keep_unmapped: bool = False
) -> Column:
    """Look up ``key`` in a small constant mapping.

    Unmapped keys become null, or pass through unchanged if ``keep_unmapped`` is set.
    """
    map_col = map_from_arrays(array_literal(mapping), array_literal(mapping.values()))
    mapped = try_element_at(map_col, as_column(key))
    return coalesce(mapped, key) if keep_unmapped else mapped


def explode_years(years: Iterable[int]) -> Column:
    """Generator function: produce one row per year, in a column named ``ano``."""
    return explode(array_literal(years)).alias("ano")
