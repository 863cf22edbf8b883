"""Operators for selecting, renaming, casting, pivoting and unioning columns."""

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from safralake.functions.columns import any_of, array_literal
from safralake.functions.parsing import parse_as


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Catalyst inlines a column's full expression into every filter it pushes down, but does not do
    so through a generator. Exploding a single-element array blocks the pushdown without changing
    the rows.
    """
    return df.withColumn(name, explode(array(value)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark sorts and sums NaN as a value."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def _strip_accents(name: str) -> str:
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()


def find_matching_columns(
    df: DataFrame, prefix: str = "", token: str = ""
) -> list[str]:
    """Return the column names that start with ``prefix`` and contain ``token``.

    The ``token`` match ignores case and accents.
    """
    token = _strip_accents(token).lower()
    return [
        name
        for name in df.columns
        if name.startswith(prefix) and token in _strip_accents(name).lower()
    ]


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns into ``schema``. Unparseable values and missing columns become null."""
    existing_cols = set(df.columns)
    typed_cols = [
        (
            parse_as(field.name, field.dataType).alias(field.name)
            if field.name in existing_cols
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    return df.select(*keep, *typed_cols)


def split_by_marker(
    df: DataFrame, columns: Sequence[str], marker: str
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where none of ``columns`` equals ``marker`` and those where any does."""
    has_marker = any_of(col(name).eqNullSafe(marker) for name in columns)
    return df.filter(~has_marker), df.filter(has_marker)


def unpivot_compound(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str], pattern: str, value: str
) -> DataFrame:
    """Unpivot ``columns``, extracting keys from their names with the named groups of ``pattern``.

    With ``(?P<cultura>.+)_(?P<ano>[0-9]{4})``, the column ``soja_2019`` yields the keys ``soja``
    and 2019. All-digit groups are converted to integers. Rows with null values are kept.
    """
    parsed_names = [re.search(pattern, name).groupdict() for name in columns]
    exploded_values = expr(
        f"posexplode(array({', '.join(f'`{name}`' for name in columns)}))"
    )
    key_cols = []
    for key in parsed_names[0]:
        labels = [groups[key] for groups in parsed_names]
        if all(label.isdigit() for label in labels):
            labels = list(map(int, labels))
        key_cols.append(get(array_literal(labels), "_column").alias(key))
    return df.select(*keep, exploded_values.alias("_column", value)).select(
        *keep, *key_cols, value
    )


def unpivot_years(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str], value: str
) -> DataFrame:
    """Unpivot year columns into rows, extracting ``ano`` from each column name."""
    return unpivot_compound(df, keep, columns, "(?P<ano>[0-9]{4})", value)


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    labels: Sequence[str],
    value: str,
    order_by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Pivot to one column per label, taking the first non-null value by ``order_by``.

    Any extra ``aggregates`` are appended. Keys with only null values are dropped.
    """
    sort_struct = struct(*order_by, value)
    first_values = [
        F.min(when(col(pivot_col) == label, sort_struct))[value].alias(label)
        for label in labels
    ]
    return df.filter(isnotnull(value)).groupBy(*keys).agg(*first_values, *aggregates)


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    aliases: Mapping[object, str],
    value: str,
) -> DataFrame:
    """Pivot to one mean column per label in ``aliases``. Keys with only null values are dropped."""
    means = [
        avg(when(col(pivot_col) == label, col(value))).alias(name)
        for label, name in aliases.items()
    ]
    return df.filter(isnotnull(value)).groupBy(*keys).agg(*means)


def pivot_series(
    df: DataFrame,
    time_col: str,
    series_col: str,
    aliases: Mapping[object, str],
    value: str,
) -> DataFrame:
    """Pivot to one row per ``time_col`` value and one summed column per series in ``aliases``."""
    sums = [
        F.sum(when(col(series_col).eqNullSafe(label), col(value))).alias(name)
        for label, name in aliases.items()
    ]
    return df.groupBy(time_col).agg(*sums)


def create_placeholder_rows(
    spark: SparkSession, name: str, values: Iterable
) -> DataFrame:
    """Create one row per value. Union these with a table to keep empty groups when aggregating."""
    return spark.range(1, numPartitions=1).select(
        explode(array_literal(values)).alias(name)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have at most one row per key."""
    unioned_df = union_all(dfs)
    value_aggs = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*value_aggs)


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as ``tag_col``."""
    return union_all(df.select(lit(key).alias(tag_col), "*") for key, df in dfs.items())
