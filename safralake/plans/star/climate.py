"""Climate fact table: station observations where available, interpolated values elsewhere."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    size,
    when,
)

from safralake.catalog import job
from safralake.domain import STUDY_YEARS
from safralake.functions.columns import all_of, any_of, map_values
from safralake.functions.parsing import parse_municipality_code
from safralake.operators.interpolation import Interpolator, Weighting
from safralake.operators.quality import require_no_violations
from safralake.operators.reshape import full_join_all
from safralake.operators.trends import share_of_total
from safralake.plans.insights.slices import Slice
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY
from safralake.plans.star.schema import FATO_CLIMA
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.plans.territory.dimension import build_municipality_years, read_dimension
from safralake.plans.weather.climate import (
    CLIMATE_VARIABLES,
    read_study_site_years,
    aggregate_station_climate,
)
from safralake.plans.weather.stations import match_confirmed_municipalities
from safralake.session import run_together
from safralake.sources.sinks import publish_table
from safralake.storage import materialize, resolve_output_dir

CLIMATE_COLUMNS = {
    "precipitacao": "precipitacao_anual_mm",
    "temperatura": "temperatura_media_anual_c",
    "umidade": "umidade_media_anual_pct",
}
# A value scores 3 if observed, 2 if interpolated from enough nearby stations, 1 if interpolated
# otherwise and 0 if missing. A row's score is the minimum across its variables.
QUALITY_LABELS = {3: "alta", 2: "media", 1: "baixa", 0: "incompleta"}
MIN_RELIABLE_STATIONS = 3
MAX_RELIABLE_DISTANCE_KM = 100


class StationNetwork(NamedTuple):
    """Observed climate per municipality, and an interpolator to estimate the missing values."""

    observed: DataFrame
    interpolator: Interpolator


def aggregate_observed_climate(
    stations_df: DataFrame, matches_df: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Average and count the values of confirmed stations per municipality and period."""
    station_codes_df = (
        matches_df.groupBy(col("codigo_wmo").alias("station"), "ano")
        .agg(collect_set(parse_municipality_code("codigo_ibge")).alias("codes"))
        .select("station", "ano", explode("codes").alias("codigo_ibge"))
    )
    agg_exprs = [
        expr(
            f"struct(avg({name}) AS value, int(count({name})) AS stations) AS observed_{name}"
        )
        for name in CLIMATE_VARIABLES
    ]
    joined_df = station_codes_df.join(stations_df.hint("merge"), ["station", "ano"])
    return joined_df.groupBy("codigo_ibge", *period_columns).agg(*agg_exprs)


def build_station_network(
    sites_df: DataFrame,
    stations_df: DataFrame,
    boundaries_df: DataFrame,
    weighting: Weighting = Weighting(),
    period_columns: Sequence[str] = ("ano",),
) -> StationNetwork:
    """Aggregate station values by municipality and index them for interpolation, per period.

    Stations are located using the materialized ``sites_df``. Both steps read ``stations_df``, so
    materialize it too if it costs more to compute than a simple aggregation of the sites.
    """

    def compute_observations() -> DataFrame:
        matches_df = match_confirmed_municipalities(sites_df, boundaries_df)
        return materialize(
            aggregate_observed_climate(stations_df, matches_df, period_columns)
        )

    def build_interpolator() -> Interpolator:
        return Interpolator(stations_df, period_columns, CLIMATE_VARIABLES, weighting)

    return StationNetwork(
        *run_together(sites_df.sparkSession, [compute_observations, build_interpolator])
    )


def read_station_network(
    spark: SparkSession, source: str, weighting: Weighting = Weighting()
) -> StationNetwork:
    """Build the station network from the source directory, scanning the daily table only once."""
    sites_df = read_study_site_years(spark, source)
    boundaries_df = read_study_boundaries(spark, source)
    return build_station_network(
        sites_df, aggregate_station_climate(sites_df), boundaries_df, weighting
    )


def interpolate_at_centroids(
    centroids_df: DataFrame, interpolator: Interpolator
) -> DataFrame:
    """Interpolate climate values at each municipality centroid that has a station in range."""
    estimates_df = interpolator.estimate(
        centroids_df.withColumnRenamed("codigo_ibge", "target")
    )
    return estimates_df.withColumnRenamed("target", "codigo_ibge")


def _observed_or_interpolated(variable: str) -> dict[str, Column]:
    """Build a variable's value, origin, station count and score columns; observations take priority."""
    observed = col(f"observed_{variable}")
    estimate = col(f"estimated_{variable}")
    is_observed = observed["value"].isNotNull()
    is_estimated = ~is_observed & (estimate["stations"] > 0)
    is_reliable = (estimate["stations"] >= MIN_RELIABLE_STATIONS) & (
        estimate["nearest_km"] <= MAX_RELIABLE_DISTANCE_KM
    )
    score = when(is_observed, 3).when(is_reliable, 2).when(is_estimated, 1).otherwise(0)
    return {
        CLIMATE_COLUMNS[variable]: coalesce(observed["value"], estimate["value"]),
        f"origem_{variable}": when(is_observed, "observado").when(
            is_estimated, "interpolado"
        ),
        f"numero_estacoes_observadas_{variable}": when(
            is_observed, observed["stations"]
        ),
        f"numero_estacoes_idw_{variable}": when(is_estimated, estimate["stations"]),
        f"score_{variable}": score,
    }


def municipal_climate(
    centroids_df: DataFrame,
    network: StationNetwork,
    period_columns: Sequence[str] = ("ano",),
) -> DataFrame:
    """Add each variable's value, origin, station counts and score per municipality and period."""
    join_keys = ["codigo_ibge", *period_columns]
    output_columns = {}
    for variable in CLIMATE_VARIABLES:
        output_columns |= _observed_or_interpolated(variable)
    input_dfs = [centroids_df.withColumn("_wanted", lit(True)), network.observed]
    observed_df = full_join_all(input_dfs, join_keys).filter("_wanted")
    missing_df = observed_df.filter(
        any_of(isnull(f"observed_{name}.value") for name in CLIMATE_VARIABLES)
    )
    interpolated_df = interpolate_at_centroids(
        missing_df.select(*centroids_df.columns), network.interpolator
    )
    joined_df = (
        full_join_all([*input_dfs, interpolated_df], join_keys)
        .filter("_wanted")
        .drop("_wanted")
    )
    return joined_df.withColumns(output_columns)


def find_inconsistent_rows(fact_df: DataFrame) -> DataFrame:
    """Return the climate fact rows whose value, origin and station counts are inconsistent."""
    checks = [
        isnull(column) == isnull(f"origem_{name}")
        for name, column in CLIMATE_COLUMNS.items()
    ]
    for method, origin in ("observadas", "observado"), ("idw", "interpolado"):
        station_count = col(f"numero_estacoes_{method}_precipitacao")
        uses_method = col("origem_precipitacao") == origin
        checks.append(
            when(uses_method, (station_count > 0).eqNullSafe(True)).otherwise(
                station_count.isNull()
            )
        )
    return fact_df.filter(~all_of(checks))


def build_climate_fact(
    dimension_df: DataFrame, network: StationNetwork, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Build one row per municipality and year, resolving each variable's origin independently."""
    score = least(*(f"score_{name}" for name in CLIMATE_VARIABLES))
    origins = array_distinct(array(*(f"origem_{name}" for name in CLIMATE_VARIABLES)))
    overall_origin = when(size(origins) > 1, "misto").otherwise(
        coalesce(origins[0], lit("sem_dado"))
    )
    centroids_df = build_municipality_years(
        dimension_df, "longitude", "latitude", years=years
    )
    return (
        municipal_climate(centroids_df, network)
        .withColumns(
            {
                "score_qualidade_climatica": score,
                "qualidade_climatica_geral": map_values(score, QUALITY_LABELS),
                "tipo_representacao_climatica": overall_origin,
            }
        )
        .select(*FATO_CLIMA.columns)
    )


def _read_dimension_and_climate(
    spark: SparkSession, source: str, weighting: Weighting
) -> tuple[DataFrame, DataFrame]:
    dimension_df, network = run_together(
        spark,
        [
            partial(read_dimension, spark, source),
            partial(read_station_network, spark, source, weighting),
        ],
    )
    return dimension_df, build_climate_fact(dimension_df, network)


@job
def climate_fact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weighting: Weighting = Weighting(),
) -> DataFrame:
    """Write and return ``fato_clima``: annual rainfall, temperature and humidity per municipality.

    Each value is the mean of the municipality's stations, falling back to an inverse distance
    weighted (IDW) estimate. The station count of the unused method is null, never 0.
    """
    output_dir = resolve_output_dir(spark, output, "climate_fact")
    _, climate_df = _read_dimension_and_climate(spark, source, weighting)

    def validate(staged_df: DataFrame) -> None:
        require_no_violations(
            find_inconsistent_rows(staged_df),
            "A climate value disagrees with its origin",
        )

    return publish_table(climate_df, f"{output_dir}/fato_clima", validate, ["ano"])


@job
def idw_climate_estimates(
    spark: SparkSession, source: str, weighting: Weighting = Weighting()
) -> DataFrame:
    """Estimate annual climate at every municipality centroid by IDW over the nearest stations.

    Municipalities with no centroid or no station in range are kept with a station count of 0.
    """

    def build_interpolator() -> Interpolator:
        stations_df = aggregate_station_climate(read_study_site_years(spark, source))
        return Interpolator(stations_df, ["ano"], CLIMATE_VARIABLES, weighting)

    dimension_df, interpolator = run_together(
        spark, [partial(read_dimension, spark, source), build_interpolator]
    )
    estimate_columns = [
        col(f"estimated_{name}").alias(name) for name in CLIMATE_VARIABLES
    ]
    centroids_df = build_municipality_years(dimension_df, "longitude", "latitude")
    return (
        centroids_df.join(
            interpolate_at_centroids(centroids_df, interpolator),
            MUNICIPALITY_YEAR_KEY,
            "left",
        )
        .unpivot(MUNICIPALITY_YEAR_KEY, estimate_columns, "variavel", "estimate")
        .selectExpr(
            *MUNICIPALITY_YEAR_KEY,
            "variavel",
            "estimate.value AS valor",
            "nvl(estimate.stations, 0) AS stations",
            "estimate.nearest_km",
        )
    )


@job
def climate_reliability(
    spark: SparkSession, source: str, within: Slice = Slice()
) -> DataFrame:
    """Return the share of municipalities at each climate quality level, per state and year."""
    dimension_df, climate_df = _read_dimension_and_climate(spark, source, Weighting())
    return (
        within.of_rows(climate_df, source, dimension_df)
        .join(dimension_df.select("codigo_ibge", "uf"), "codigo_ibge")
        .groupBy("uf", "ano", "score_qualidade_climatica", "qualidade_climatica_geral")
        .agg(count("*").alias("municipalities"))
        .withColumn("share_pct", share_of_total("municipalities", ["uf", "ano"]))
    )
