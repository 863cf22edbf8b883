"""Annual climate per station, and cross-validation of its spatial interpolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, year

from safralake.catalog import job
from safralake.domain import FIRST_YEAR, LAST_YEAR
from safralake.functions.columns import sum_or_zero
from safralake.functions.measures import flag_to_int
from safralake.operators.interpolation import Interpolator, Weighting
from safralake.operators.spatial import filter_valid_coordinates
from safralake.plans.weather.stations import (
    aggregate_with_median_position,
    site_years,
    station_year_locations,
)
from safralake.sources.inputs import read_input
from safralake.storage import materialize

CLIMATE_VARIABLES = ["precipitacao", "temperatura", "umidade"]
# Maps each daily flag column to its annual day-count column.
FLAG_COUNT_COLUMNS = {
    "choveu": "dias_com_chuva",
    "chuva_forte": "dias_chuva_forte",
    "temperatura_extrema_alta": "dias_calor_extremo",
    "temperatura_extrema_baixa": "dias_frio_extremo",
    "ventania_extrema": "dias_ventania_extrema",
    "vento_forte": "dias_vento_forte",
    "umidade_muito_alta": "dias_umidade_muito_alta",
    "umidade_baixa": "dias_umidade_baixa",
}


@job
def station_year_climate(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate daily weather into 18 annual climate measures per station.

    Incomplete years are kept; use ``dias_observados`` and the mean completeness to judge their
    reliability. Sums with no readings are 0.
    """
    return (
        read_input(spark, source, "weather_daily")
        .filter("codigo_wmo IS NOT NULL AND data IS NOT NULL")
        .groupBy("codigo_wmo", year("data").alias("ano"))
        .agg(
            sum_or_zero("precipitacao_total_mm").alias("precipitacao_anual_mm"),
            avg("temperatura_media_c").alias("temperatura_media_anual_c"),
            avg("temperatura_maxima_c").alias("temperatura_maxima_media_c"),
            avg("temperatura_minima_c").alias("temperatura_minima_media_c"),
            avg("umidade_media_pct").alias("umidade_media_anual_pct"),
            sum_or_zero("radiacao_total_mj_m2").alias("radiacao_anual_mj_m2"),
            F.max("rajada_maxima_ms").alias("rajada_maxima_anual_ms"),
            avg("velocidade_vento_media_ms").alias("velocidade_vento_media_anual_ms"),
            *(
                sum_or_zero(flag_to_int(flag)).alias(count_col)
                for flag, count_col in FLAG_COUNT_COLUMNS.items()
            ),
            avg("completude_pct").alias("completude_media_pct"),
            count("*").alias("dias_observados"),
        )
    )


@job
def located_station_climate(spark: SparkSession, source: str) -> DataFrame:
    """Join annual station climate to the station's municipality, for validated locations only."""
    valid_locations = station_year_locations(spark, source).filter(
        "qualidade_geografica = 'ok'"
    )
    station_municipalities = valid_locations.select(
        "codigo_ibge", "municipio", "uf", "codigo_wmo", "ano"
    ).distinct()
    climate = station_year_climate(spark, source)
    return station_municipalities.join(climate, ["codigo_wmo", "ano"]).select(
        "codigo_ibge", "municipio", "uf", *climate.columns
    )


def filter_study_years(daily: DataFrame) -> DataFrame:
    """Filter daily rows to the study years, using a date range to allow predicate pushdown."""
    return daily.filter(
        f"data BETWEEN DATE '{FIRST_YEAR}-01-01' AND DATE '{LAST_YEAR}-12-31'"
    )


def read_study_site_years(spark: SparkSession, source: str) -> DataFrame:
    """Read the daily weather of the study years and aggregate it with :func:`site_years`."""
    return site_years(filter_study_years(read_input(spark, source, "weather_daily")))


def climate_aggregates() -> list[Column]:
    """Return aggregates over :func:`site_years` for total rain, mean temperature and mean humidity.

    A measure with no readings is null, so a failed rain gauge is not mistaken for a drought.
    """
    return [
        expr("sum(rain_sum) AS precipitacao"),
        expr("try_divide(sum(temperature_sum), sum(temperature_days)) AS temperatura"),
        expr("try_divide(sum(humidity_sum), sum(humidity_days)) AS umidade"),
        expr("sum(rain_days) AS rain_days"),
    ]


def aggregate_station_climate(sites: DataFrame) -> DataFrame:
    """Compute the median position and :func:`climate_aggregates` per ``station`` and year."""
    station_sites = sites.withColumnRenamed("codigo_wmo", "station")
    return aggregate_with_median_position(
        station_sites, ["station", "ano"], *climate_aggregates()
    )


@job
def idw_holdout_error(
    spark: SparkSession, source: str, weighting: Weighting = Weighting()
) -> DataFrame:
    """Compute IDW error (MAE and RMSE) per year and variable by leave-one-out cross-validation."""
    stations = materialize(
        filter_valid_coordinates(
            aggregate_station_climate(read_study_site_years(spark, source))
        )
    )
    targets = stations.withColumnRenamed("station", "target")
    interpolator = Interpolator(stations, ["ano"], CLIMATE_VARIABLES, weighting)
    estimates = interpolator.estimate(targets, leave_one_out=True)
    error_structs = [
        expr(
            f"struct({name} AS measured, estimated_{name}.value - {name} AS error)"
        ).alias(name)
        for name in CLIMATE_VARIABLES
    ]
    error = col("trial.error")
    return (
        targets.join(estimates, ["target", "ano"], "left")
        .unpivot("ano", error_structs, "variavel", "trial")
        .filter("trial.measured IS NOT NULL")
        .groupBy("ano", "variavel")
        .agg(
            count("*").alias("stations"),
            count(error).alias("estimated"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
