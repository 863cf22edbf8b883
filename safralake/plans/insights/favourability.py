"""Score climate suitability for soy by region, state and municipality."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, try_divide, when

from safralake.catalog import job
from safralake.operators.aggregates import aggregate_levels
from safralake.operators.ordering import rank, rank_distinct_values
from safralake.operators.scoring import ToleranceRange
from safralake.plans.star.climate import (
    CLIMATE_COLUMNS,
    StationNetwork,
    build_climate_fact,
    build_station_network,
)
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.plans.territory.dimension import read_dimension
from safralake.plans.weather.climate import (
    read_study_site_years,
    aggregate_station_climate,
)
from safralake.session import run_together
from safralake.storage import materialize

# Heuristic annual ranges for rain-fed soy: rainfall (mm), mean temperature (°C), mean humidity (%).
SOY_CLIMATE_TOLERANCES = {
    "precipitacao_anual_mm": ToleranceRange(450, 1400, 1800, 3000),
    "temperatura_media_anual_c": ToleranceRange(10, 22, 26, 38),
    "umidade_media_anual_pct": ToleranceRange(30, 65, 75, 100),
}
FAVOURABILITY_THRESHOLDS = {"alta": 95.0, "media": 85.0}


def _read_annualised_network(
    spark: SparkSession, source: str, min_rain_days: int, trust_dry_gauges: bool
) -> tuple[StationNetwork, int]:
    """Return the station network with annualised rainfall and the count of excluded rain records."""
    sites = read_study_site_years(spark, source)
    stations = aggregate_station_climate(sites)
    is_reliable = expr(
        f"rain_days >= {min_rain_days} AND (precipitacao > 0 OR {trust_dry_gauges})"
    )
    annual_rainfall = when(
        is_reliable, try_divide("precipitacao", "rain_days") * 365.25
    )
    annualised = stations.withColumn("precipitacao", annual_rainfall)
    excluded_count = stations.filter("rain_days > 0").filter(~is_reliable).count()
    return (
        build_station_network(sites, annualised, read_study_boundaries(spark, source)),
        excluded_count,
    )


@job
def climate_favourability(
    spark: SparkSession,
    source: str,
    tolerances: Mapping[str, ToleranceRange] = SOY_CLIMATE_TOLERANCES,
    min_rain_days: int = 180,
    trust_dry_gauges: bool = False,
) -> DataFrame:
    """Score (0 to 100) and rank every region, state and municipality by climate suitability for soy.

    Each year's score is the geometric mean of its rainfall, temperature and humidity suitability,
    so one unfavourable factor cannot be offset by the others. A location's ``score`` is the mean of
    its scored municipality-years and ``worst_score`` is the minimum. ``observed_pct`` is the
    percentage of them with rainfall from the municipality's own gauge. Locations with no scored
    year have a null score.

    Rainfall is annualised because a raw total would make every incomplete record look like a
    drought. A station-year's rainfall is excluded if it has fewer than ``min_rain_days`` measured
    days or, unless ``trust_dry_gauges`` is set, if it is zero. ``rain_records_left_out`` counts
    these exclusions.
    """
    read_network = partial(
        _read_annualised_network, spark, source, min_rain_days, trust_dry_gauges
    )
    dimension, (network, excluded_count) = run_together(
        spark, [partial(read_dimension, spark, source), read_network]
    )
    climate = build_climate_fact(dimension, network)
    factor_scores = [limits.suitability(name) for name, limits in tolerances.items()]
    yearly_scores = climate.withColumn(
        "score", F.pow(math.prod(factor_scores), 1 / len(factor_scores)) * 100
    )
    location_keys = ["regiao", "uf", "codigo_ibge", "municipio"]
    aggregations = {
        "rated_years": "count(score)",
        **{name: f"avg({name})" for name in CLIMATE_COLUMNS.values()},
        "observed_pct": "100 * avg(nvl2(score, int(origem_precipitacao = 'observado'), NULL))",
        "worst_score": "min(score)",
        "score": "round(avg(score), 6)",
    }
    location_scores = materialize(
        aggregate_levels(
            yearly_scores.join(dimension, "codigo_ibge"),
            {
                "region": location_keys[:1],
                "state": location_keys[:2],
                "municipality": location_keys,
            },
            [expr(sql).alias(name) for name, sql in aggregations.items()],
        )
    )
    score_class = (
        when(col("score") >= FAVOURABILITY_THRESHOLDS["alta"], "alta")
        .when(col("score") >= FAVOURABILITY_THRESHOLDS["media"], "media")
        .when(isnotnull("score"), "baixa")
    )
    ranks = rank_distinct_values(
        location_scores, ["level"], "score", {"position": rank()}
    )
    return location_scores.join(ranks, ["level", "score"], "left").select(
        "level",
        *location_keys,
        *aggregations,
        score_class.alias("classe"),
        "position",
        lit(excluded_count).cast("long").alias("rain_records_left_out"),
    )
