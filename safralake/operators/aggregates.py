"""Grouped aggregations. Each one partially aggregates within each task before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    grouping_id,
    isnotnull,
    lit,
    struct,
    try_multiply,
)

from safralake.functions.columns import all_of, map_values


def aggregate_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    drop_null_keys: bool = False,
) -> DataFrame:
    """Aggregate over several grouping sets in one pass; ``level`` names each row's grouping set.

    Key columns outside a row's grouping set are null. With ``drop_null_keys``, an input row is
    excluded only from the grouping sets for which it has a null key.
    """
    keys = list(dict.fromkeys(key for grouping in levels.values() for key in grouping))
    level_by_grouping_id = {
        sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        ): name
        for name, grouping in levels.items()
    }
    has_valid_keys = all_of(
        (F.grouping(key) == 1) | isnotnull(key) for key in keys if drop_null_keys
    )
    return (
        df.groupingSets([list(grouping) for grouping in levels.values()], *keys)
        .agg(
            map_values(grouping_id().cast("int"), level_by_grouping_id).alias("level"),
            has_valid_keys.alias("_complete"),
            *measures,
        )
        .filter("_complete")
        .drop("_complete")
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Count the values of string columns, returning ``column_name``, ``value`` and ``row_count``."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    if not keep_nulls:
        unpivoted = unpivoted.filter(isnotnull("value"))
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def build_crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return ``row_count`` for each pair of non-null values, plus marginal totals marked by null."""
    pair_counts = (
        df.filter(isnotnull(row) & isnotnull(column)).groupBy(row, column).count()
    )
    return pair_counts.cube(row, column).agg(F.sum("count").alias("row_count"))


def compute_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Return ``row_count`` of non-null values per bin; bins start at multiples of ``bin_width``."""
    bin_start = try_multiply(floor(col(value_col) / bin_width), lit(bin_width)).alias(
        "bin_start"
    )
    bins = df.filter(isnotnull(value_col)).groupBy(*keys, bin_start)
    return bins.agg(count("*").alias("row_count"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row that sorts last by ``order_by`` for each key.

    Nulls sort first, and the remaining columns break ties.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *other_cols)).alias("_row"))
    return latest.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns)
    )
