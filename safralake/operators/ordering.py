"""Operators that depend on row order, written so that no task has to hold a whole group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    asc,
    col,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from safralake.functions.columns import ColumnOrName, coalesce_zero
from safralake.operators.joins import join_lookup
from safralake.storage import materialize

_SLICE_ROWS_LOG2 = 21


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a leading 1-based ``position`` column.

    Each task emits at most ``k`` rows, and only the final ``k`` are numbered.
    """
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(k).select(position, "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark limits every group to ``k`` rows within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def sample_n(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample ``n`` distinct keys uniformly, independent of row order and partitioning."""
    key_hash = xxhash64(lit(seed), *keys)
    return df.dropDuplicates(list(keys)).orderBy(key_hash, *keys).limit(n)


def with_surrogate_key(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a column of unique positive ids, without a shuffle.

    Ids have gaps and may change on recomputation, so materialize the result before joining on them.
    """
    return df.select((monotonically_increasing_id() + 1).alias(output_col), "*")


def assign_range_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Assign increasing ids to evenly sized ranges of ``order_by``, up to about two million rows.

    The result is materialized, so the ids are stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    slice_id = shiftright(monotonically_increasing_id(), _SLICE_ROWS_LOG2)
    return materialize(sorted_df.withColumn(output_col, slice_id))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before``, the sum over a group's preceding rows, and ``<amount>_total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned into
    slices that are summed independently, and the per-group window sees one subtotal per slice.
    """
    # Packing the group and slice into one key lets the join and the next window share a shuffle.
    partition_key = struct(*keys, "_slice").alias("_part")
    sliced = assign_range_slices(df, [*keys, *order_by], "_slice")
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    offsets = subtotals.select(
        partition_key,
        *(
            F.sum(name).over(preceding_slices).alias(f"{name}_before")
            for name in amount_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in amount_cols
        ),
    )
    preceding_rows = (
        Window.partitionBy("_part").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    running_totals = {
        f"{name}_before": coalesce_zero(f"{name}_before")
        + coalesce_zero(F.sum(name).over(preceding_rows))
        for name in amount_cols
    }
    joined = sliced.select("*", partition_key).join(offsets, "_part")
    return joined.withColumns(running_totals).drop("_slice", "_part")


def compute_value_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    descending: bool = False,
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null value, with running totals in value order.

    ``rows`` is the value's frequency and ``amount`` its sum; both come with the ``_before`` and
    ``_total`` columns of :func:`with_running_totals`. Ranks, shares and quantiles all derive from
    this table, in which even a heavily skewed value is a single row. ``weight_col`` gives an
    optional frequency weight for each input row.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.sum(weight_col or lit(1)).alias("rows"))
        .withColumn("amount", col("rows") * col(value_col))
    )
    order_by = desc(value_col) if descending else asc(value_col)
    return with_running_totals(value_counts, keys, [order_by], ["rows", "amount"])


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Rank each group's distinct values in descending order, for joining back to the rows.

    ``metrics`` maps output columns to expressions such as :func:`rank` or :func:`cumulative_share`.
    """
    return compute_value_distribution(df, keys, value_col, descending=True).select(
        *keys, value_col, *(metric.alias(name) for name, metric in metrics.items())
    )


def rank() -> Column:
    """Metric for :func:`rank_distinct_values`: 1 plus the count of greater values; ties share it."""
    return col("rows_before") + 1


def cumulative_share() -> Column:
    """Metric for :func:`rank_distinct_values`: percentage of the total from values >= this one."""
    return try_divide(col("amount_before") + col("amount"), "amount_total") * 100


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    span: int = 4096,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` at or before each integer ``position_col``.

    Groups are split into buckets of ``span`` positions. Only one row per bucket enters the window
    that carries values forward, so a very large group is still distributed across many tasks.
    """
    bucketed = df.withColumn("_stretch", floor(col(position_col) / span))
    entry_sql = (
        f"if(_mark IS NULL, NULL, struct(`{position_col}` AS start, _mark AS value))"
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A bucket's first interval holds the value carried in from earlier buckets, or null if none.
    intervals = (
        bucketed.withColumn("_mark", value)
        .groupBy(*keys, "_stretch")
        .agg(expr(f"sort_array(collect_set({entry_sql})) AS _own"))
        .withColumn(
            "_marks",
            array_prepend("_own", F.max(array_max("_own")).over(preceding_buckets)),
        )
        .selectExpr(
            *keys,
            "_stretch",
            "_marks",
            "posexplode_outer(_marks) AS (_number, _section)",
        )
        .selectExpr(
            *keys, "_stretch", "_section", "get(_marks, _number + 1).start AS _end"
        )
    )
    return (
        join_lookup(bucketed, intervals, [*keys, "_stretch"])
        .filter(
            f"(`{position_col}` < _section.start OR `{position_col}` >= _end) IS NOT TRUE"
        )
        .select(*df.columns, col("_section.value").alias(output_col))
    )
