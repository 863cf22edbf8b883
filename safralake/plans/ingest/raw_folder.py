"""Ingest a directory of raw files, in their published formats, into five typed tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, is_valid_utf8, substring_index

from safralake.catalog import job
from safralake.functions.columns import map_values, sum_or_zero
from safralake.operators.reshape import union_all, union_tagged
from safralake.plans.crops.reports import parse_report_cells
from safralake.plans.emissions.inventory import LONG_TABLE_OPTIONS, unpivot_inventory
from safralake.plans.soil.layers import unpivot_soil, with_region_names
from safralake.plans.weather.station_files import store_hourly_readings
from safralake.session import run_together
from safralake.sources.files import (
    list_files,
    read_csv_by_name,
    read_geojson_lines,
    read_text_lines,
)
from safralake.sources.inputs import read_archive_folder, read_inventory_files
from safralake.sources.schemas import INPUT_SCHEMAS
from safralake.sources.sinks import write_table
from safralake.storage import exists, materialize, resolve_output_dir

_LATITUDES = """filter(
    transform(flatten(array_compact(flatten(array_compact(geometry)))), vertex -> get(vertex, 1)),
    latitude -> latitude IS NOT NULL AND NOT isnan(latitude))"""


class IngestResult(NamedTuple):
    """The ingested rows and errors of one source. Both record the source file in ``caminho``."""

    rows: DataFrame
    errors: DataFrame


def _ingest_crops(spark: SparkSession, folder: str, target: str) -> IngestResult:
    lines = read_text_lines(spark, folder)
    cells = parse_report_cells(lines).withColumn("caminho", col("arquivo"))
    invalid_lines = lines.filter(~is_valid_utf8("texto"))
    errors = invalid_lines.selectExpr("arquivo AS caminho", "'not_utf8' AS erro")
    return IngestResult(write_table(cells, target), errors)


def _ingest_soil(spark: SparkSession, folder: str, target: str) -> IngestResult:
    raw_soil = read_csv_by_name(spark, folder, INPUT_SCHEMAS["soil_carbon"])
    soil = with_region_names(
        unpivot_soil(raw_soil.filter("erro IS NULL"), keep=["caminho"])
    )
    return IngestResult(write_table(soil, target, ["ano"]), _select_errors(raw_soil))


def _ingest_inventory(spark: SparkSession, folder: str, target: str) -> IngestResult:
    inventory = read_inventory_files(spark, folder)
    long_df = unpivot_inventory(inventory.filter("erro IS NULL"), keep=["caminho"])
    # Partitioning by source would make each task sort all its rows. Rows are already clustered by
    # file, so Parquet statistics on ``fonte`` let readers skip the other sources.
    return IngestResult(
        write_table(long_df, target, options=LONG_TABLE_OPTIONS),
        _select_errors(inventory),
    )


def _ingest_boundaries(spark: SparkSession, folder: str, target: str) -> IngestResult:
    schema = INPUT_SCHEMAS["municipal_boundaries"]
    features = materialize(read_geojson_lines(spark, folder, schema, strict=False))
    boundaries = features.filter("erro IS NULL").drop("erro")
    return IngestResult(write_table(boundaries, target), _select_errors(features))


def _ingest_archives(spark: SparkSession, folder: str, target: str) -> IngestResult:
    return IngestResult(
        *store_hourly_readings(read_archive_folder(spark, folder), target)
    )


def _select_errors(df: DataFrame) -> DataFrame:
    return df.filter("erro IS NOT NULL").select("caminho", "erro")


class RawSource(NamedTuple):
    """A raw data directory, its ingest function, and SQL expressions for a row's values and name."""

    folder: str
    land: Callable[[SparkSession, str, str], IngestResult]
    values: str
    name: str


SOURCES = {
    "crops": RawSource(
        "crop_report", _ingest_crops, "array(valor)", "municipio_original"
    ),
    "soil": RawSource(
        "soil_carbon", _ingest_soil, "array(carbono_solo_t_ha)", "municipio"
    ),
    "inventory": RawSource(
        "emission_inventory", _ingest_inventory, "array(emissao_t)", "municipio"
    ),
    "boundaries": RawSource(
        "municipal_boundaries", _ingest_boundaries, _LATITUDES, "nm_mun"
    ),
    "archives": RawSource(
        "station_archives", _ingest_archives, "array(precipitacao_mm)", "arquivo"
    ),
}


def _compute_subtotals(df: DataFrame, spec: RawSource) -> DataFrame:
    """Compute control totals per file and name. Grouping by name avoids a sort to find its max."""
    explode_sql = f"posexplode_outer({spec.values}) AS (place, value)"
    return (
        df.selectExpr(
            "caminho AS file", f"nullif({spec.name}, '') AS name", explode_sql
        )
        .groupBy("file", "name")
        .agg(
            expr("count_if(nvl(place, 0) = 0) AS rows_stored"),
            expr("count(value) AS value_count"),
            expr("sum(value) AS control_total"),
        )
    )


@job
def raw_folder_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest raw reports, exports, boundaries and archives, and return a per-file audit table.

    Overwrites ``crops``, ``soil``, ``inventory``, ``boundaries`` and ``archives``, recording each
    row's source file in ``caminho``. Files of any size are read in chunks, and each CSV export may
    have its own delimiter and encoding. Invalid files, archive members and lines are written to
    ``errors`` without failing the run. A source with no directory keeps its existing table.

    The audit table, written as ``files``, is computed from the output tables for reconciliation
    with the publisher's totals. Files that produced no rows are listed with zero counts, and files
    outside the known directories have a null source.
    """
    output_dir = resolve_output_dir(spark, output, "raw_folder_ingest")
    available_sources = {
        name: spec
        for name, spec in SOURCES.items()
        if exists(spark, f"{source}/{spec.folder}")
    }
    if not available_sources:
        raise FileNotFoundError(f"{source} holds none of the raw folders")
    ingest_tasks = [
        partial(spec.land, spark, f"{source}/{spec.folder}", f"{output_dir}/{name}")
        for name, spec in available_sources.items()
    ]
    results = dict(zip(available_sources, run_together(spark, ingest_tasks)))
    errors = union_tagged(
        {name: result.errors for name, result in results.items()}, "source"
    ).distinct()

    top_level_dir = substring_index("caminho", "/", 1)
    file_listing = (
        list_files(spark, source)
        .withColumn(
            "source",
            map_values(
                top_level_dir, {spec.folder: name for name, spec in SOURCES.items()}
            ),
        )
        .selectExpr(
            "source", "nvl2(source, get(split(caminho, '/', 2), 1), caminho) AS file"
        )
    )
    subtotals = {
        name: _compute_subtotals(result.rows, available_sources[name])
        for name, result in results.items()
    }
    sum_column_names = ("rows_stored", "value_count", "control_total")
    file_audit = (
        union_all([file_listing, union_tagged(subtotals, "source")])
        .groupBy("source", "file")
        .agg(
            *(sum_or_zero(name).alias(name) for name in sum_column_names),
            F.max("name").alias("greatest_name"),
        )
    )
    tables = {"files": file_audit, "errors": errors}
    write_tasks = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return run_together(spark, write_tasks)[0]
