"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. These
operators compute quantiles from a distributed table of value counts instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    floor,
    isnotnull,
    row_number,
    sqrt,
    try_divide,
    when,
)

from safralake.functions.columns import coalesce_zero, sum_or_zero
from safralake.operators.joins import join_lookup
from safralake.operators.ordering import compute_value_distribution

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)
_BINS_PER_POINT = 10_000


def _quantile(value_col: str, probability: float) -> Column:
    """Build an aggregate that interpolates a value distribution at ``probability * (n - 1)``."""
    position = f"{probability!r}D * (rows_total - 1)"
    lower = f"max(if(rows_before <= floor({position}), `{value_col}`, NULL))"
    upper = f"max(if(rows_before <= ceil({position}), `{value_col}`, NULL))"
    fraction = f"max({position} - floor({position}))"
    interpolated = f"(1 - {fraction}) * {lower} + {fraction} * {upper}"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def _aggregate_quantiles(
    distribution: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    quantiles = [
        _quantile(value_col, p).alias(name) for name, p in probabilities.items()
    ]
    return distribution.groupBy(*keys).agg(*quantiles)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column for each named probability."""
    return _aggregate_quantiles(
        compute_value_distribution(df, keys, value_col), keys, value_col, probabilities
    )


def compute_weighted_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight_col: str,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact medians of ``value_cols``, plus any ``aggregates``, in one shuffle by ``keys``.

    ``weight_col`` is a frequency weight and must be at least 1. An all-null group has a null
    median. Each group is sorted within a single partition, so pre-aggregate repeated values into
    one weighted row first.
    """

    def median_candidate(name: str) -> Column:
        """Return the value for the one or two rows at the group's weighted midpoint, else null."""
        row_weight = when(isnotnull(name), col(weight_col))
        window = Window.partitionBy(*keys).orderBy(name)
        cumulative_weight, total_weight = (
            F.sum(row_weight).over(window.rowsBetween(Window.unboundedPreceding, end))
            for end in (Window.currentRow, Window.unboundedFollowing)
        )
        return when(
            total_weight.between(
                2 * (cumulative_weight - row_weight), 2 * cumulative_weight
            ),
            col(name),
        )

    with_candidates = df.withColumns(
        {f"_middle_{name}": median_candidate(name) for name in value_cols}
    )
    medians = [avg(f"_middle_{name}").alias(name) for name in value_cols]
    return with_candidates.groupBy(*keys).agg(*medians, *aggregates)


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles per group."""
    mean = col("amount_total") / col("rows_total")
    sum_of_squares = F.sum(col("rows") * F.pow(col(value_col) - mean, 2))
    return (
        compute_value_distribution(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("n"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum("rows") - 1)).alias("stddev"),
            F.min(value_col).alias("minimum"),
            *(_quantile(value_col, p / 100).alias(f"p{p}") for p in percentiles),
            F.max(value_col).alias("maximum"),
        )
    )


def compute_box_plot_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    iqr_multiplier: float = 1.5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. A value within
    ``tolerance`` of a fence is not an outlier.
    """
    distribution = compute_value_distribution(df, keys, value_col)
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = _aggregate_quantiles(distribution, keys, value_col, quartiles)
    margin = (col("q3") - col("q1")) * iqr_multiplier + tolerance
    is_low_outlier = col(value_col) < col("q1") - margin
    is_high_outlier = col(value_col) > col("q3") + margin
    inlier_value = when(~is_low_outlier & ~is_high_outlier, col(value_col))
    return (
        join_lookup(distribution, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("n"),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            sum_or_zero(when(is_low_outlier, col("rows"))).alias("low_outliers"),
            sum_or_zero(when(is_high_outlier, col("rows"))).alias("high_outliers"),
        )
    )


def _aggregate_tercile_cuts(
    distribution: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    cuts = [
        F.min(
            when(expr(f"3 * rows_before >= {tercile} * rows_total"), col(value_col))
        ).alias(name)
        for tercile, name in ((1, "middle_from"), (2, "upper_from"))
    ]
    return distribution.groupBy(*keys).agg(*cuts)


def compute_tercile_cuts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``middle_from`` and ``upper_from``, the minimums of each group's top two terciles.

    A value's tercile depends on the number of strictly lower values, so ties are never split.
    """
    return _aggregate_tercile_cuts(
        compute_value_distribution(df, keys, value_col), keys, value_col
    )


def compute_score_tercile_cuts(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Like :func:`compute_tercile_cuts`, for the distinct values of a 0-100 score in a few groups.

    The known range avoids a full sort: a histogram finds the two bins per group that contain a
    tercile boundary, and only their values are sorted.
    """
    scores = df.select(*keys, score_col).dropna().distinct()
    # A non-nullable bin gets no inferred null filter, so both branches reuse the same shuffle.
    binned = scores.withColumn(
        "_bin", coalesce_zero(floor(col(score_col) * _BINS_PER_POINT))
    )
    group_window = Window.partitionBy(*keys)
    boundary_conditions = [
        f"({n} * rows_total + 2) DIV 3 - _before BETWEEN 0 AND count - 1"
        for n in (1, 2)
    ]
    boundary_bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumn(
            "_before", F.sum("count").over(group_window.orderBy("_bin")) - col("count")
        )
        .withColumn("rows_total", F.sum("count").over(group_window))
        .filter(" OR ".join(boundary_conditions))
    )
    rank_in_bin = row_number().over(
        Window.partitionBy(*keys, "_bin").orderBy(score_col)
    )
    boundary_scores = binned.join(
        broadcast(boundary_bins), [*keys, "_bin"]
    ).repartition(*keys)
    distribution = boundary_scores.withColumn(
        "rows_before", col("_before") + rank_in_bin - 1
    )
    return _aggregate_tercile_cuts(distribution, keys, score_col)


def tercile_label(value_col: str, labels: Sequence[str]) -> Column:
    """Label a row joined to :func:`compute_tercile_cuts` as low, middle or high; null if null."""
    low, middle, high = labels
    return (
        when(col(value_col) >= col("upper_from"), high)
        .when(col(value_col) >= col("middle_from"), middle)
        .when(isnotnull(value_col), low)
    )
