"""Rebuild climate tables from the raw archives when the processed rain data is unreliable."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    dense_rank,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    year,
)

from safralake.catalog import job
from safralake.functions.measures import state_to_region
from safralake.functions.parsing import parse_decimal_comma
from safralake.operators.aggregates import get_latest_per_key
from safralake.operators.interpolation import Weighting
from safralake.operators.joins import split_by_bloom_filter
from safralake.operators.reshape import evaluate_once, union_all
from safralake.plans.star.climate import (
    StationNetwork,
    build_climate_fact,
    build_station_network,
)
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.plans.territory.dimension import read_dimension
from safralake.plans.weather.climate import (
    aggregate_station_climate,
    filter_study_years,
)
from safralake.plans.weather.hourly import STATION_HOUR_KEY, has_station_hour
from safralake.plans.weather.rain import (
    audit_station_files,
    find_stuck_gauges,
    filter_valid_files,
)
from safralake.plans.weather.station_files import (
    parse_block_lines,
    is_in_study_states,
    select_ingest_errors,
    read_station_blocks,
)
from safralake.plans.weather.stations import site_years
from safralake.session import run_together
from safralake.sources.inputs import read_archives
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

_MEMBER_KEY = ["caminho", "arquivo"]
_STATION_FILE_KEY = ["codigo_wmo", *_MEMBER_KEY]
_STATION_DAY_KEY = ["codigo_wmo", "data"]
_LOCATION_COLUMNS = ["uf", "latitude", "longitude"]


def station_days(
    blocks: DataFrame, archives: DataFrame, suspect_gauges: DataFrame
) -> DataFrame:
    """Aggregate the latest reading of each station-hour into daily weather.

    Negative rain values and rain from ``suspect_gauges`` are excluded. A day that appears in a
    single file with no duplicate hours is aggregated before any shuffle. Only the remaining,
    conflicting days have their readings shuffled for deduplication.
    """
    study_blocks = blocks.filter(
        is_in_study_states() & (col("codigo_wmo") != "") & isnotnull("caminho")
    )
    stuck_files = suspect_gauges.selectExpr(*_MEMBER_KEY, "TRUE AS is_stuck")
    file_days = materialize(_aggregate_file_days(study_blocks, stuck_files))
    resolved_days = _resolve_conflicting_days(
        study_blocks, file_days.filter("is_contested"), archives, stuck_files
    )
    daily = union_all(
        [
            resolved_days,
            file_days.filter("NOT is_contested").select(*resolved_days.columns),
        ]
    )
    return daily.select(
        "*", state_to_region("uf").alias("regiao"), year("data").alias("ano")
    )


def _extract_readings(blocks: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Parse the lines that have a station and hour, adding the location declared in their file."""
    for name in "latitude", "longitude":
        blocks = evaluate_once(blocks, name, parse_decimal_comma(name))
    readings = parse_block_lines(
        blocks, ["codigo_wmo", *_LOCATION_COLUMNS, *passthrough_cols]
    )
    # Evaluate once, or the filter would split and parse every line again for each predicate.
    for name in "data", "hora":
        readings = evaluate_once(readings, name, col(name))
    return readings.filter(has_station_hour()).drop("is_reading")


def _daily_aggregates() -> list[Column]:
    return [
        expr(
            "sum(if(precipitacao_mm >= 0, precipitacao_mm, NULL)) AS precipitacao_total_mm"
        ),
        avg("temperatura_c").alias("temperatura_media_c"),
        avg("umidade_pct").alias("umidade_media_pct"),
    ]


def _nullify_stuck_rain(rows: DataFrame, rain: str) -> DataFrame:
    return rows.withColumn(rain, when(isnull("is_stuck"), col(rain))).drop("is_stuck")


def _aggregate_file_days(blocks: DataFrame, stuck_files: DataFrame) -> DataFrame:
    """Aggregate readings per file and day.

    ``is_contested`` flags station-days that have a duplicate hour or appear in multiple files.
    """
    has_duplicate_hour = expr(
        "count(*) > bit_count(bit_or(shiftleft(1L, hora))) AS repeats_hour"
    )
    in_multiple_files = count("*").over(Window.partitionBy(*_STATION_DAY_KEY)) > 1
    return (
        _extract_readings(blocks, _MEMBER_KEY)
        .groupBy(*_STATION_FILE_KEY, *_LOCATION_COLUMNS, "data")
        .agg(has_duplicate_hour, *_daily_aggregates())
        .join(stuck_files, _MEMBER_KEY, "left")
        .transform(_nullify_stuck_rain, "precipitacao_total_mm")
        .withColumn("is_contested", col("repeats_hour") | in_multiple_files)
        .drop("repeats_hour")
    )


def _resolve_conflicting_days(
    blocks: DataFrame,
    conflicting_days: DataFrame,
    archives: DataFrame,
    stuck_files: DataFrame,
) -> DataFrame:
    """Re-aggregate ``conflicting_days`` from the latest reading of each hour.

    Each day takes its location from its last hour. File metadata is joined before blocks are
    exploded into lines, so a line carries only its file's recency rank within the station and
    is shuffled once, by station-day.
    """
    recency_window = Window.partitionBy("codigo_wmo").orderBy(
        "modificado_em", *_MEMBER_KEY
    )
    ranked_files = (
        conflicting_days.groupBy(*_STATION_FILE_KEY)
        .agg(collect_set("data").alias("dates"))
        .join(archives.select("caminho", "modificado_em"), "caminho")
        .join(stuck_files, _MEMBER_KEY, "left")
        .withColumn("recency", dense_rank().over(recency_window))
    )
    candidate_blocks, _ = split_by_bloom_filter(blocks, conflicting_days, *_MEMBER_KEY)
    readings_by_day = (
        _extract_readings(
            candidate_blocks.join(ranked_files, _STATION_FILE_KEY),
            ["recency", "is_stuck", "dates"],
        )
        .filter("array_contains(dates, data)")
        .drop("dates")
        .repartition(*_STATION_DAY_KEY)
    )
    return (
        get_latest_per_key(readings_by_day, STATION_HOUR_KEY, ["recency", "linha"])
        .transform(_nullify_stuck_rain, "precipitacao_mm")
        .groupBy(*_STATION_DAY_KEY)
        .agg(
            *_daily_aggregates(),
            max_by(struct(*_LOCATION_COLUMNS), "hora").alias("place"),
        )
        .select("*", "place.*")
        .drop("place")
    )


@job
def raw_climate_rebuild(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weighting: Weighting = Weighting(),
) -> DataFrame:
    """Rebuild annual municipal climate from the raw archives, excluding rain from stuck gauges.

    The archives are decompressed once. Writes ``errors`` (the skipped files), ``suspect_gauges``,
    the rebuilt ``station_days`` and ``municipal_climate``, and returns ``municipal_climate``.
    """
    output_dir = resolve_output_dir(spark, output, "raw_climate_rebuild")
    archives = read_archives(spark, source)

    def rebuild_network() -> StationNetwork:
        is_error_or_in_scope = isnotnull("erro") | is_in_study_states()
        blocks = materialize(read_station_blocks(archives).filter(is_error_or_in_scope))
        write_table(select_ingest_errors(blocks), f"{output_dir}/errors")
        stuck_gauges = find_stuck_gauges(
            filter_valid_files(audit_station_files(blocks))
        )
        daily = station_days(
            blocks, archives, write_table(stuck_gauges, f"{output_dir}/suspect_gauges")
        )
        sites = site_years(
            filter_study_years(
                write_table(daily, f"{output_dir}/station_days", ["ano"])
            )
        )
        boundaries = read_study_boundaries(spark, source)
        return build_station_network(
            sites, aggregate_station_climate(sites), boundaries, weighting
        )

    fact_inputs = run_together(
        spark, [partial(read_dimension, spark, source), rebuild_network]
    )
    climate = build_climate_fact(*fact_inputs).drop(
        "score_qualidade_climatica",
        "qualidade_climatica_geral",
        "tipo_representacao_climatica",
    )
    return write_table(climate, f"{output_dir}/municipal_climate", ["ano"])
