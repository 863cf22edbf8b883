"""Profile the completeness, coverage and distributions of the daily weather table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from safralake.catalog import job
from safralake.operators.aggregates import compute_histogram, value_counts
from safralake.operators.quality import profile_nulls
from safralake.operators.quantiles import compute_box_plot_stats
from safralake.operators.trends import share_of_total
from safralake.plans.weather.climate import FLAG_COUNT_COLUMNS
from safralake.sources.inputs import read_input

DAILY_MEASURES = ["precipitacao_total_mm", "temperatura_media_c", "umidade_media_pct"]
# Each sketch retains 2**14 hashes: exact up to that cardinality, about 0.8% error above it.
_SKETCH_SIZE_LOG2 = 14


def _unpivot_measures(daily: DataFrame, group_col: str) -> DataFrame:
    return daily.filter(isnotnull(group_col)).unpivot(
        group_col, DAILY_MEASURES, "measure", "value"
    )


@job
def daily_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report the null rate of each daily weather column, highest first."""
    return profile_nulls(read_input(spark, source, "weather_daily"))


@job
def daily_flag_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each daily flag and label value, including nulls, to detect unexpected spellings."""
    categorical_cols = [
        *FLAG_COUNT_COLUMNS,
        "classe_chuva",
        "classe_vento",
        "status_dados",
    ]
    return value_counts(
        read_input(spark, source, "weather_daily"), categorical_cols, keep_nulls=True
    )


@job
def weather_box_plots(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact box plot statistics for daily rain, temperature and humidity by state."""
    unpivoted = _unpivot_measures(read_input(spark, source, "weather_daily"), "uf")
    return compute_box_plot_stats(unpivoted, ["uf", "measure"], "value")


@job
def weather_histograms(spark: SparkSession, source: str, width: int = 5) -> DataFrame:
    """Compute equal-width histograms of daily rain, temperature and humidity by region."""
    group_cols = ["regiao", "measure"]
    unpivoted = _unpivot_measures(read_input(spark, source, "weather_daily"), "regiao")
    histogram = compute_histogram(unpivoted, group_cols, "value", width)
    return histogram.withColumn("share_pct", share_of_total("row_count", group_cols))


@job
def approx_distinct_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct stations and station-days by state and year; null keys mark totals.

    A single scan builds Theta sketches, which are then merged for the totals. The estimates depend
    only on the set of values, not on duplicates, row order or partitioning.
    """
    distinct_keys = {"stations": ["codigo_wmo"], "station_days": ["codigo_wmo", "data"]}
    sketches = (
        read_input(spark, source, "weather_daily")
        .filter("codigo_wmo IS NOT NULL AND uf IS NOT NULL AND data IS NOT NULL")
        .groupBy("uf", year("data").alias("ano"))
        .agg(
            count("*").alias("row_count"),
            *(
                theta_sketch_agg(xxhash64(*key_cols), _SKETCH_SIZE_LOG2).alias(name)
                for name, key_cols in distinct_keys.items()
            ),
        )
    )
    return sketches.cube("uf", "ano").agg(
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(name)
            for name in distinct_keys
        ),
    )
