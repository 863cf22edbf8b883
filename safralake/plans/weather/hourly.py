"""Processed hourly readings, which may include late, duplicate or corrected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    year,
)

from safralake.catalog import job
from safralake.functions.parsing import (
    parse_hour,
    parse_number,
    nullify_invalid_reading,
)
from safralake.operators.aggregates import get_latest_per_key
from safralake.operators.quantiles import PERCENTILES
from safralake.operators.reshape import evaluate_once
from safralake.sources.inputs import read_input

STATION_HOUR_KEY = ["codigo_wmo", "data", "hora"]
HOURLY_MEASURES = ["precipitacao_mm", "temperatura_c", "umidade_pct", "vento_ms"]


def parse_hourly_rain() -> Column:
    """Parse ``precipitacao_mm`` as a number; sentinel values and invalid readings become null."""
    return nullify_invalid_reading(parse_number("precipitacao_mm"))


def has_station_hour() -> Column:
    """Check that all station-hour key columns are non-null. Requires the ``hora`` column."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in STATION_HOUR_KEY))


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hora``, the hour (0-23) parsed from ``hora_utc``."""
    return evaluate_once(df, "hora", parse_hour("hora_utc"))


def parse_readings(df: DataFrame) -> DataFrame:
    """Parse the hour and precipitation, dropping rows with an incomplete station-hour key."""
    return (
        with_hour(df)
        .filter(has_station_hour())
        .withColumn("precipitacao_mm", parse_hourly_rain())
        .select(*STATION_HOUR_KEY, *HOURLY_MEASURES, "arquivo", "recebido_em")
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the last received reading per station-hour, breaking ties by file name and values."""
    return get_latest_per_key(
        readings, STATION_HOUR_KEY, ["recebido_em", "arquivo", *HOURLY_MEASURES]
    )


@job
def climate_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate deduplicated hourly readings per station at day, month and year grain.

    Months and years are rolled up from daily sums and counts, so their means weight each hour
    equally.
    """
    daily = (
        current_readings(parse_readings(read_input(spark, source, "weather_hourly")))
        .groupBy("codigo_wmo", "data")
        .agg(
            count("*").alias("hours"),
            count_if(col("precipitacao_mm") > 0).alias("rain_hours"),
            F.sum("precipitacao_mm").alias("rain"),
            F.sum("temperatura_c").alias("temperature_sum"),
            count("temperatura_c").alias("temperature_hours"),
            F.max("temperatura_c").alias("warmest"),
            F.min("temperatura_c").alias("coldest"),
            F.sum("umidade_pct").alias("humidity_sum"),
            count("umidade_pct").alias("humidity_hours"),
        )
    )

    def hourly_mean(measure: str) -> Column:
        return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_hours"))

    periods_sql = "stack(3, 'day', data, 'month', trunc(data, 'month'), 'year', trunc(data, 'year'))"
    return (
        daily.selectExpr("*", f"{periods_sql} AS (grain, period_start)")
        .groupBy("grain", "codigo_wmo", "period_start")
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("rain_hours").alias("rain_hours"),
            F.sum("rain").alias("precipitacao_mm"),
            hourly_mean("temperature").alias("temperatura_media_c"),
            F.max("warmest").alias("temperatura_maxima_c"),
            F.min("coldest").alias("temperatura_minima_c"),
            hourly_mean("humidity").alias("umidade_media_pct"),
        )
    )


@job
def approx_weather_quantiles(
    spark: SparkSession, source: str, accuracy: int = 500
) -> DataFrame:
    """Estimate annual percentiles of hourly temperature, humidity and wind with mergeable sketches.

    Each estimate is an actual reading with a relative rank error of at most ``1 / accuracy``. Only
    the sketches are shuffled, so the job costs a single scan.
    """
    measures = HOURLY_MEASURES[1:]
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    sketches = [
        struct(
            count(name).alias("n"),
            percentile_approx(name, probabilities, accuracy).alias("estimates"),
        ).alias(name)
        for name in measures
    ]
    return (
        read_input(spark, source, "weather_hourly")
        .filter(isnotnull("data"))
        .groupBy(year("data").alias("ano"))
        .agg(*sketches)
        .unpivot("ano", measures, "measure", "sketch")
        .select("*", posexplode("sketch.estimates").alias("step", "estimate"))
        .withColumn("percentile", get(lit(list(PERCENTILES)), "step"))
        .select("ano", "measure", "percentile", "sketch.n", "estimate")
    )
