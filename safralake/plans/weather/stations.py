"""Geocode weather stations and validate their declared locations against municipal boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    year,
)

from safralake.catalog import job
from safralake.functions.measures import geo_quality_status, percent
from safralake.functions.statistics import span
from safralake.operators.ordering import top_k
from safralake.operators.quantiles import compute_weighted_medians
from safralake.operators.spatial import join_within, match_points_to_polygons
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.sources.inputs import read_input
from safralake.storage import materialize

SITE_COLUMNS = ["codigo_wmo", "uf", "regiao", "latitude", "longitude"]


def site_years(daily: DataFrame, *extra_keys: Column) -> DataFrame:
    """Pre-aggregate daily rows by station, declared state and region, position and year.

    The result is materialized. Stations rarely move, so it is hundreds of times smaller than the
    daily table but still gives exact yearly medians, sums and means. ``extra_keys`` are additional
    grouping keys that subdivide a year.
    """
    return materialize(
        daily.filter("codigo_wmo IS NOT NULL AND data IS NOT NULL")
        .groupBy(*SITE_COLUMNS, year("data").alias("ano"), *extra_keys)
        .agg(
            expr("count(*) AS days"),
            expr("min(data) AS first_day"),
            expr("max(data) AS last_day"),
            expr("sum(precipitacao_total_mm) AS rain_sum"),
            expr("count(precipitacao_total_mm) AS rain_days"),
            expr("sum(temperatura_media_c) AS temperature_sum"),
            expr("count(temperatura_media_c) AS temperature_days"),
            expr("sum(umidade_media_pct) AS humidity_sum"),
            expr("count(umidade_media_pct) AS humidity_days"),
        )
    )


def aggregate_with_median_position(
    sites: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate materialized :func:`site_years`, adding the exact day-weighted median position."""
    return compute_weighted_medians(
        sites, keys, ["latitude", "longitude"], "days", aggregates
    )


def _select_boundaries(boundaries: DataFrame) -> DataFrame:
    return boundaries.selectExpr(
        "cd_mun AS codigo_ibge",
        "nm_mun AS municipio",
        "sigla_uf AS uf_ibge",
        "geometry",
    )


def reverse_geocode(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``codigo_ibge``, ``municipio`` and ``uf_ibge`` of each municipality containing a point."""
    return join_within(points, _select_boundaries(boundaries))


def _aggregate_declared_positions(sites: DataFrame, *aggregates: Column) -> DataFrame:
    declared_sites = sites.dropna(subset=["uf", "regiao"])
    return aggregate_with_median_position(
        declared_sites, ["codigo_wmo", "ano", "uf", "regiao"], *aggregates
    )


def locate_station_years(sites: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Reverse geocode each station's median position per year and declared state and region."""
    positions = _aggregate_declared_positions(
        sites,
        F.sum("days").alias("dias_registrados"),
        F.min("first_day").alias("primeira_data"),
        F.max("last_day").alias("ultima_data"),
    )
    geocoded_df = reverse_geocode(materialize(positions), boundaries)
    return geocoded_df.withColumn(
        "qualidade_geografica", geo_quality_status("uf", "uf_ibge")
    )


def match_confirmed_municipalities(
    sites: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return station, year and IBGE code for rows that :func:`locate_station_years` marks ``ok``.

    The result may contain duplicates. Unmatched positions are not needed, which avoids a join.
    """
    matched_df = match_points_to_polygons(
        _aggregate_declared_positions(sites), _select_boundaries(boundaries)
    )
    return matched_df.filter(geo_quality_status("uf", "uf_ibge") == "ok").select(
        "codigo_wmo", "ano", "codigo_ibge"
    )


@job
def station_year_locations(spark: SparkSession, source: str) -> DataFrame:
    """Find each station's municipality per year and check it against the declared state.

    Uses the median position, so a few days of bad coordinates do not affect the result.
    """
    sites = site_years(read_input(spark, source, "weather_daily"))
    return locate_station_years(sites, read_study_boundaries(spark, source))


@job
def station_match_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report yearly geocoding quality and the percentage of municipalities with a station."""
    total_municipalities = (
        read_study_boundaries(spark, source).agg(count_distinct("cd_mun")).scalar()
    )
    return (
        station_year_locations(spark, source)
        .groupBy("ano")
        .agg(
            count_distinct("codigo_wmo").alias("stations"),
            count_if(isnull("codigo_ibge")).alias("unmatched"),
            count_if(col("qualidade_geografica") != "ok").alias("state_mismatches"),
            count_distinct("codigo_ibge").alias("municipalities_reached"),
        )
        .withColumn(
            "coverage_pct", percent("municipalities_reached", total_municipalities)
        )
    )


def _read_geocoded_sites(spark: SparkSession, source: str) -> DataFrame:
    """Read every location a station has declared, with its date range and municipalities."""
    sites = (
        read_input(spark, source, "weather_daily")
        .filter(isnotnull("codigo_wmo"))
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.min("data").alias("primeira_data"),
            F.max("data").alias("ultima_data"),
            count("data").alias("quantidade_dias"),
            avg("completude_pct").alias("completude_media_pct"),
        )
    )
    return reverse_geocode(
        materialize(sites), read_study_boundaries(spark, source)
    ).drop("uf_ibge")


def _count_variants_per_station(geocoded_sites: DataFrame) -> DataFrame:
    return geocoded_sites.groupBy("codigo_wmo").agg(
        count_distinct("latitude", "longitude").alias("positions"),
        count_distinct("uf", "regiao").alias("territories"),
        count_distinct("codigo_ibge").alias("municipalities"),
    )


@job
def station_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Find stations with more than one position, declared territory or municipality."""
    variant_counts = _count_variants_per_station(_read_geocoded_sites(spark, source))
    return variant_counts.filter("greatest(positions, territories, municipalities) > 1")


@job
def station_location_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the location history of stations that match more than one municipality.

    Use it to distinguish a real relocation from a position inside overlapping boundaries.
    """
    geocoded_sites = materialize(_read_geocoded_sites(spark, source))
    multi_match_stations = _count_variants_per_station(geocoded_sites).filter(
        "municipalities > 1"
    )
    return geocoded_sites.dropna(subset=SITE_COLUMNS).join(
        multi_match_stations, "codigo_wmo", "left_semi"
    )


@job
def station_coordinate_drift(
    spark: SparkSession, source: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` stations by the range of their recorded coordinates, in degrees."""
    drift_df = (
        read_input(spark, source, "weather_daily")
        .select("codigo_wmo", "latitude", "longitude")
        .dropna()
        .distinct()
        .groupBy("codigo_wmo")
        .agg(
            count("*").alias("positions"),
            span("latitude").alias("delta_lat"),
            span("longitude").alias("delta_lon"),
        )
        .filter("positions > 1")
        .withColumn("delta_total", col("delta_lat") + col("delta_lon"))
    )
    return top_k(drift_df, [desc("delta_total"), "codigo_wmo"], k)
