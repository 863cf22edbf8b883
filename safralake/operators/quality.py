"""Data-quality profiles and rules. Results are returned as DataFrames; only ``require_*`` and
``verify_*`` raise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    size,
    struct,
    when,
)

from safralake.functions.columns import (
    ColumnOrName,
    sum_columns,
    any_null,
    as_column,
    coalesce_zero,
    sum_or_zero,
)
from safralake.functions.measures import percent
from safralake.operators.joins import find_orphan_keys
from safralake.operators.ordering import top_k
from safralake.operators.reshape import create_placeholder_rows, union_all, union_tagged


class DataQualityError(ValueError):
    """Raised when a table violates a rule that downstream consumers rely on."""


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column; ``position`` 1 is the column with the most."""
    null_counts = [f"count(*) - count(`{name}`) AS `{name}`" for name in df.columns]
    profile = (
        df.selectExpr("count(*) AS row_count", *null_counts)
        .unpivot("row_count", None, "column_name", "missing")
        .select(
            "column_name",
            "row_count",
            "missing",
            percent("missing", "row_count").alias("missing_pct"),
        )
    )
    ranked = top_k(profile, [desc("missing"), "column_name"], len(null_counts))
    return ranked.select(*profile.columns, "position")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct values and nulls in each column, and flag constant columns.

    For that flag, null counts as a value: one value plus nulls is not constant, but all nulls is.
    """
    value_counts = (
        df.selectExpr(*(f"string(`{name}`) AS `{name}`" for name in columns))
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    is_constant = count("count") == 1
    return (
        union_all(
            [
                value_counts,
                create_placeholder_rows(df.sparkSession, "column_name", columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            count("value").alias("distinct_values"),
            sum_or_zero(when(isnull("value"), col("count"))).alias("null_count"),
            is_constant.alias("is_constant"),
            when(is_constant, F.max("value")).alias("constant_value"),
        )
    )


def drop_constant_columns(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop the columns that :func:`profile_columns` flagged as constant."""
    constant_columns = profile.filter("is_constant").select("column_name").collect()
    return df.drop(*(row.column_name for row in constant_columns))


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the columns, as two longs, to shuffle in place of a wide row.

    Spark's hash skips nulls, so each column's null flag is hashed along with its value.
    """
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return [
        expr(f"xxhash64({seed}, {hash_inputs}) AS _digest_{seed}") for seed in (0, 1)
    ]


def compute_duplicate_histogram(
    df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Count the keys that have 1, 2, ... ``copies``; without ``keys``, compare whole rows."""
    key_counts = df.groupBy(*(keys or row_fingerprint(df.columns))).agg(
        count("*").alias("copies")
    )
    return key_counts.groupBy("copies").agg(
        count("*").alias("key_count"), F.sum(col("copies") - 1).alias("surplus_rows")
    )


def profile_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    percentages: Sequence[str] = (),
) -> DataFrame:
    """Count each measure's values by sign, plus nulls, infinities and percentages above 100."""
    value = col("value")
    is_percentage = col("measure").isin(*percentages)
    return (
        df.unpivot(list(keys), list(measures), "measure", "value")
        .groupBy(*keys, "measure")
        .agg(
            count_if(value.isNull()).alias("missing"),
            count_if(value < 0).alias("negative"),
            count_if(value == 0).alias("zero"),
            count_if(value > 0).alias("positive"),
            count_if(F.abs(value) == float("inf")).alias("infinite"),
            when(is_percentage, count_if(value > 100)).alias("over_100"),
        )
    )


def filled(*columns: str) -> Column:
    """Rule: count the rows with a null in any of the columns."""
    return count_if(any_null(columns))


def non_negative(*columns: str) -> Column:
    """Rule: count the negative values across the columns."""
    return sum_columns(count_if(col(name) < 0) for name in columns)


def unique_key(*columns: str) -> Column:
    """Rule: count the duplicate rows after the first of each key, treating nulls as equal."""
    return count("*") - count_distinct(struct(*columns))


def expect_exact_bounds(column: str, min_value: int, max_value: int) -> Column:
    """Rule: return 0 if the column's bounds are exactly ``min_value`` and ``max_value``, else 1."""
    bounds_match = F.min(column).eqNullSafe(min_value) & F.max(column).eqNullSafe(
        max_value
    )
    return (~bounds_match).cast("int")


def expect_exact_set(column: ColumnOrName, expected: Sequence[str]) -> Column:
    """Rule: count the distinct unexpected values plus the expected values that are missing."""
    value = as_column(column)
    is_expected = value.isin(*expected)
    missing_count = len(expected) - size(collect_set(when(is_expected, value)))
    return count_distinct(when(~is_expected, value)) + missing_count


def expect_distinct_count(column: str, expected: int) -> Column:
    """Rule: return the absolute difference between the actual and expected distinct counts."""
    return F.abs(count_distinct(column) - expected)


def check_expectations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate all rules in one scan, returning ``rule``, ``violations`` and ``passed``.

    A rule is any aggregate that counts violations, such as :func:`filled` or :func:`unique_key`.
    """
    counts = df.agg(
        *(coalesce_zero(rule).cast("long").alias(name) for name, rule in rules.items())
    )
    results = counts.unpivot([], None, "rule", "violations")
    return results.withColumn("passed", col("violations") == 0)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a few example rows if ``violations`` is not empty."""
    # Usually empty. A sorted limit confirms that in one job; a plain one runs ever larger scans.
    examples = violations.orderBy(violations.columns[0]).take(3)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise if any key is duplicated."""
    require_no_violations(
        df.groupBy(*keys).count().filter("count > 1"), f"{table} repeats a key"
    )


def require_foreign_key(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], table: str
) -> None:
    """Raise if a non-null foreign key is missing from the dimension."""
    require_no_violations(
        find_orphan_keys(facts, dimension, keys),
        f"{table} has keys outside its dimension",
    )


def verify_round_trip(
    written: DataFrame, stored: DataFrame, table: str, aggregates: Sequence[Column] = ()
) -> None:
    """Raise if the data read back from a table differs from the data written.

    Compares the row count, an order-independent checksum of all values, and any additional
    ``aggregates``. Neither side is shuffled.
    """
    checksum = F.sum(row_fingerprint(written.columns)[0].cast("decimal(38,0)"))
    profiles = (
        union_tagged({"written": written, "stored": stored}, "_side")
        .groupBy("_side")
        .agg(struct(count("*").alias("rows"), checksum.alias("checksum"), *aggregates))
    )
    profile_by_side = dict(profiles.collect())
    if profile_by_side.get("written") != profile_by_side.get("stored"):
        raise DataQualityError(
            f"{table} does not read back as written: {profile_by_side}"
        )
