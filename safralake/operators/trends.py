"""Period-over-period changes, shares, correlations and linear regression.

The window expressions are intended for pre-aggregated data, such as one row per year or per
class, so that each window partition stays small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    regr_slope,
    sequence,
    when,
)

from safralake.functions.measures import percent, percent_change, percent_of_positive
from safralake.functions.statistics import (
    SUMMATION_TOLERANCE,
    pearson,
    pearson_p_value,
    span,
    varies,
)
from safralake.operators.reshape import pivot_mean


def previous_value(value_col: str, keys: Sequence[str], time_col: str) -> Column:
    """Return the value at ``time_col`` - 1, or null if the series has a gap there."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    return when(
        lag(time_col).over(window) == col(time_col) - 1, lag(value_col).over(window)
    )


def first_difference(value_col: str, keys: Sequence[str], time_col: str) -> Column:
    """Return the change from the previous time step."""
    return col(value_col) - previous_value(value_col, keys, time_col)


def denoised_difference(value_col: str, keys: Sequence[str], time_col: str) -> Column:
    """Return :func:`first_difference`, made constant if it varies only by floating-point error."""
    diff = first_difference(value_col, keys, time_col)
    window = Window.partitionBy(*keys)
    min_diff = F.min(diff).over(window)
    max_diff = F.max(diff).over(window)
    is_noise = (
        max_diff - min_diff
        <= F.max(F.abs(value_col)).over(window) * SUMMATION_TOLERANCE
    )
    return when(is_noise & diff.isNotNull(), min_diff).otherwise(diff)


def step_change_pct(value_col: str, keys: Sequence[str], time_col: str) -> Column:
    """Return the percentage change from the previous time step."""
    return percent_change(value_col, previous_value(value_col, keys, time_col))


def share_of_total(value_col: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the value as a percentage of its group total, or null if the total is 0."""
    return percent(value_col, F.sum(value_col).over(Window.partitionBy(*partition_by)))


def baseline_value(
    value_col: str, is_baseline: Column, partition_by: Sequence[str] = ()
) -> Column:
    """Return the value of the group's baseline row on every row of the group."""
    return F.max(when(is_baseline, col(value_col))).over(
        Window.partitionBy(*partition_by)
    )


def gap_to_baseline_pct(
    value_col: str, is_baseline: Column, partition_by: Sequence[str] = ()
) -> Column:
    """Return the percentage difference from the group's baseline row."""
    return percent_change(
        value_col, baseline_value(value_col, is_baseline, partition_by)
    )


def compute_endpoint_change(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    start: int,
    end: int,
) -> DataFrame:
    """Compute the ``start`` and ``end`` means per key, with their ``change`` and ``change_pct``.

    Keys with only null values are dropped.
    """
    change = col("end") - col("start")
    return pivot_mean(
        df, keys, time_col, {start: "start", end: "end"}, value_col
    ).withColumns(
        {"change": change, "change_pct": percent_of_positive(change, "start")}
    )


def correlate_columns(
    df: DataFrame,
    keys: Sequence[str],
    column_pairs: Sequence[tuple[str, str]],
    min_span: float = 0.0,
) -> DataFrame:
    """Compute ``n`` and Pearson's ``r`` per group for each pair of columns, ``a`` and ``b``.

    Each pair uses the rows where both values are non-null. ``r`` is null if either column is
    constant over those rows or its range is less than ``min_span``.
    """
    pair_structs = ", ".join(
        f"named_struct('a', '{a}', 'b', '{b}', 'x', double(`{a}`), 'y', double(`{b}`))"
        for a, b in column_pairs
    )
    paired_df = df.select(*keys, expr(f"inline(array({pair_structs}))")).withColumns(
        {"x": when(isnotnull("y"), col("x")), "y": when(isnotnull("x"), col("y"))}
    )
    meets_min_span = (span("x") >= min_span) & (span("y") >= min_span)
    return paired_df.groupBy(*keys, "a", "b").agg(
        count("x").alias("n"), when(meets_min_span, pearson("x", "y")).alias("r")
    )


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group, ignoring rows with either null.

    Returns ``n``, ``mean_y``, ``slope``, ``intercept``, ``r``, ``p_value``, ``min_x`` and
    ``max_x``. A constant ``y`` gives slope 0 and a null ``r``; a constant ``x`` gives a null slope
    and intercept.
    """
    paired_df = df.select(
        *keys,
        when(isnotnull(y), col(x)).cast("double").alias("_x"),
        when(isnotnull(x), col(y)).cast("double").alias("_y"),
    )
    slope = when(varies("_y"), regr_slope("_y", "_x")).otherwise(0.0)
    stats_df = paired_df.groupBy(*keys).agg(
        count("_x").alias("n"),
        avg("_x").alias("_mean_x"),
        avg("_y").alias("mean_y"),
        when(varies("_x"), slope).alias("slope"),
        pearson("_x", "_y").alias("r"),
        F.min("_x").alias("min_x"),
        F.max("_x").alias("max_x"),
    )
    return stats_df.withColumns(
        {
            "intercept": expr("mean_y - slope * _mean_x"),
            "p_value": pearson_p_value("r", "n"),
        }
    ).drop("_mean_x")


def sample_fitted_line(fits: DataFrame, num_points: int) -> DataFrame:
    """Sample each line from :func:`fit_linear_regression` at evenly spaced x values.

    Adds the ``point`` index and its ``x`` and ``y``.
    """
    return (
        fits.filter(isnotnull("slope"))
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", expr(f"min_x + (max_x - min_x) * point / {num_points - 1}"))
        .withColumn("y", expr("intercept + slope * x"))
    )
