"""Monthly weather: data completeness per station, and climate per municipality and state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, day, expr, last_day, month, trunc

from safralake.catalog import job
from safralake.operators.interpolation import Weighting
from safralake.operators.reshape import union_tagged
from safralake.plans.star.climate import (
    CLIMATE_COLUMNS,
    StationNetwork,
    municipal_climate,
    build_station_network,
)
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.plans.territory.dimension import build_municipality_years, read_dimension
from safralake.plans.weather.climate import climate_aggregates, filter_study_years
from safralake.plans.weather.stations import aggregate_with_median_position, site_years
from safralake.session import run_together
from safralake.sources.inputs import read_input
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

_MONTH_KEY = ["ano", "mes"]
_MONTHLY_COLUMNS = {
    "precipitacao": "precipitacao_mm",
    "temperatura": "temperatura_c",
    "umidade": "umidade_pct",
}
_DAILY_COLUMNS = {
    "rain": "precipitacao_total_mm",
    "temperature": "temperatura_media_c",
    "humidity": "umidade_media_pct",
}


@job
def weather_availability(spark: SparkSession, source: str) -> DataFrame:
    """Count the days with rain, temperature and humidity readings per station and month.

    A day is complete if it has all three. ``longest_gap_days`` is the month's longest run of
    incomplete days. Empty months between a station's first and last record are included. Each
    month's days are encoded as a bitmask, so duplicate rows have no effect and each task shuffles
    one small row per station and month.
    """
    day_bit_sql = "shiftleft(1L, day(data) - 1)"
    mask_columns = {"recorded": "data", **_DAILY_COLUMNS}
    monthly_masks = (
        read_input(spark, source, "weather_daily")
        .filter("codigo_wmo IS NOT NULL AND data IS NOT NULL")
        .groupBy("codigo_wmo", trunc("data", "month").alias("seen"))
        .agg(
            *(
                expr(f"bit_or(nvl2({column}, {day_bit_sql}, 0)) AS {name}")
                for name, column in mask_columns.items()
            )
        )
    )
    next_observed_month_sql = "lead(seen) OVER (PARTITION BY codigo_wmo ORDER BY seen)"
    complete_mask_sql = "rain & temperature & humidity"
    gaps_sql = f"split(lpad(bin({complete_mask_sql}), calendar_days, '0'), '1')"
    return (
        monthly_masks.withColumn(
            "until", expr(f"nvl(add_months({next_observed_month_sql}, -1), seen)")
        )
        .withColumn("month", expr("explode(sequence(seen, until, INTERVAL 1 MONTH))"))
        .withColumns(
            {name: expr(f"if(month = seen, {name}, 0)") for name in mask_columns}
        )
        .withColumn("calendar_days", day(last_day("month")))
        .selectExpr(
            "codigo_wmo",
            "month",
            "calendar_days",
            "bigint(bit_count(recorded)) AS days_recorded",
            *(
                f"bigint(bit_count({name})) AS days_{name}_measured"
                for name in _DAILY_COLUMNS
            ),
            f"bit_count({complete_mask_sql}) / calendar_days * 100 AS availability_pct",
            f"bigint(length(array_max({gaps_sql}))) AS longest_gap_days",
        )
    )


def _read_monthly_network(
    spark: SparkSession, source: str, weighting: Weighting
) -> StationNetwork:
    """Build a station network with monthly values and annual positions and municipalities."""
    daily = filter_study_years(read_input(spark, source, "weather_daily"))
    sites = site_years(daily, month("data").alias("mes"))
    station_sites = sites.withColumnRenamed("codigo_wmo", "station")
    monthly_values = station_sites.groupBy("station", *_MONTH_KEY).agg(
        *climate_aggregates()
    )
    annual_positions = aggregate_with_median_position(station_sites, ["station", "ano"])
    stations = materialize(monthly_values.join(annual_positions, ["station", "ano"]))
    return build_station_network(
        sites, stations, read_study_boundaries(spark, source), weighting, _MONTH_KEY
    )


@job
def monthly_territory_climate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weighting: Weighting = Weighting(),
) -> DataFrame:
    """Write and return ``monthly_climate``: rain, temperature and humidity by territory and month.

    Municipalities use the mean of their own stations, falling back to an IDW estimate, as in
    ``climate_fact``. States use the unweighted mean of their municipalities and have null
    ``origem_*`` columns.
    """
    output_dir = resolve_output_dir(spark, output, "monthly_territory_climate")
    read_network = partial(_read_monthly_network, spark, source, weighting)
    dimension, network = run_together(
        spark, [partial(read_dimension, spark, source), read_network]
    )
    municipality_years = build_municipality_years(
        dimension, "uf", "longitude", "latitude"
    )
    centroids = municipality_years.withColumn("mes", expr("explode(sequence(1, 12))"))
    climate_exprs = []
    for variable, name in _MONTHLY_COLUMNS.items():
        climate_exprs += [
            f"{CLIMATE_COLUMNS[variable]} AS {name}",
            f"origem_{variable}",
        ]
    municipalities = materialize(
        municipal_climate(centroids, network, _MONTH_KEY).selectExpr(
            "string(codigo_ibge) AS place", "uf", *_MONTH_KEY, *climate_exprs
        )
    )
    states = municipalities.groupBy(col("uf").alias("place"), *_MONTH_KEY).agg(
        *(avg(name).alias(name) for name in _MONTHLY_COLUMNS.values())
    )
    monthly_climate = union_tagged(
        {"municipality": municipalities.drop("uf"), "state": states}, "level"
    )
    return write_table(
        monthly_climate, f"{output_dir}/monthly_climate", ["level", "ano"]
    )
