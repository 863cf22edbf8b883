"""Correlation aggregates that return null on constant input instead of an error or noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    least,
    lit,
    reflect,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)

from safralake.functions.columns import ColumnOrName, as_column

# Relative tolerance, well above the floating-point error caused by differences in summation order.
SUMMATION_TOLERANCE = 1e-13


def span(value: ColumnOrName) -> Column:
    """Aggregate function: return the range of the values (max minus min)."""
    return F.max(value) - F.min(value)


def varies(value: ColumnOrName) -> Column:
    """Aggregate function: return whether the values differ by more than floating-point noise."""
    return span(value) > F.max(F.abs(value)) * SUMMATION_TOLERANCE


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return Pearson's r over non-null pairs; null if x or y is constant."""
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(varies(x) & varies(y), signum(r) * least(F.abs(r), lit(1.0)))


def pearson_p_value(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-sided p-value for a Pearson correlation ``r`` with sample size ``n``.

    The Student's t tail is computed with the regularised beta function, which stays accurate for
    very small p-values. The function comes from the Commons Math library bundled with Spark.
    """
    r, n = as_column(r), as_column(n)
    p_value = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2,
        lit(0.5),
    )
    return when(r.isNotNull() & (n > 2), p_value.cast("double"))
